-- Per month, the ten accounts with the most revenue and their names.
WITH a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Account_ID ORDER BY Export_Seq) AS rn FROM accounts)
  WHERE rn = 1 AND Account_ID IS NOT NULL
), p AS (
  SELECT strftime(Date, '%Y-%m') AS Period, Account_ID, CAST(sum(Revenue) AS DOUBLE) AS Revenue, count(*) AS Calls
  FROM call_log WHERE Date IS NOT NULL AND Account_ID IS NOT NULL GROUP BY 1, 2
), t AS (
  SELECT *, row_number() OVER (PARTITION BY Period ORDER BY Revenue DESC NULLS LAST, Account_ID) AS Position FROM p
)
SELECT t.Period, t.Position, t.Account_ID, a.Account_Name, t.Revenue, t.Calls
FROM t LEFT JOIN a ON a.Account_ID = t.Account_ID WHERE t.Position <= 10
