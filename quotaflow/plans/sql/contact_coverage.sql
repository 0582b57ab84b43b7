-- Deduplicated accounts per territory and those without any contact or activity.
WITH a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Account_ID ORDER BY Export_Seq) AS rn FROM accounts)
  WHERE rn = 1 AND Account_ID IS NOT NULL
)
SELECT Territory, count(*) AS Accounts,
       count(*) FILTER (WHERE Account_ID NOT IN (SELECT Account_ID FROM contacts WHERE Account_ID IS NOT NULL))
         AS Without_Contact,
       count(*) FILTER (WHERE Account_ID NOT IN (SELECT Account_ID FROM activities WHERE Account_ID IS NOT NULL))
         AS Without_Activity
FROM a GROUP BY Territory
