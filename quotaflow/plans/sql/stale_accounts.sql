-- Master accounts idle for more than 90 days before 2026-01-01, or never contacted.
WITH a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Account_ID ORDER BY Export_Seq) AS rn FROM accounts)
  WHERE rn = 1
), cd AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Contact_ID ORDER BY Export_Seq) AS rn FROM contacts)
  WHERE rn = 1
), pc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Account_ID ORDER BY Contact_ID NULLS LAST) AS pn FROM cd)
  WHERE pn = 1
), sm AS (
  SELECT Account_ID, count(Activity_ID) AS ti, max(d) AS last_c, min(d) AS first_c,
         count(*) FILTER (WHERE Activity_Type = 'Call') AS calls,
         count(*) FILTER (WHERE Activity_Type = 'Email') AS emails,
         count(*) FILTER (WHERE Activity_Type = 'Meeting') AS meetings
  FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(Activity_Date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_strptime(regexp_replace(Activity_Date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS d FROM activities)
  WHERE Account_ID IS NOT NULL GROUP BY Account_ID
), m AS (
  SELECT a.Account_ID, a.Account_Name, a.Territory, a.Rep_Name, a.Campaign_Type, a.Industry,
         CASE WHEN regexp_full_match(regexp_replace(a.Created_Date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_strptime(regexp_replace(a.Created_Date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS Created_Date,
         CASE WHEN regexp_full_match(regexp_replace(a.Last_Activity_Date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_strptime(regexp_replace(a.Last_Activity_Date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS Last_Activity_Date,
         CAST(trunc(coalesce(CASE WHEN isnan(a.Company_Size) THEN NULL ELSE a.Company_Size END, 0e0)) AS BIGINT) AS Company_Size,
         CAST(trunc(coalesce(CASE WHEN isnan(a.Revenue_Potential) THEN NULL ELSE a.Revenue_Potential END, 0e0)) AS BIGINT) AS Revenue_Potential,
         a.Historical_Conversion_Rate, a.Export_Seq, pc.Full_Name, pc.Phone, pc.Email,
         coalesce(sm.ti, 0) AS Total_Interactions, sm.last_c AS Last_Contact, sm.first_c AS First_Contact,
         coalesce(sm.calls, 0) AS Calls, coalesce(sm.emails, 0) AS Emails, coalesce(sm.meetings, 0) AS Meetings
  FROM a LEFT JOIN pc ON a.Account_ID IS NOT DISTINCT FROM pc.Account_ID LEFT JOIN sm ON a.Account_ID = sm.Account_ID
), x AS (
  SELECT Account_ID, Account_Name, Rep_Name, Territory, Last_Contact,
         floor(date_diff('microsecond', Last_Contact, TIMESTAMP '2026-01-01 00:00:00') / 86400000000e0) AS Days_Idle,
         Total_Interactions
  FROM m
)
SELECT Account_ID, Account_Name, Rep_Name, Territory, Last_Contact, CAST(Days_Idle AS BIGINT) AS Days_Idle,
       Total_Interactions
FROM x WHERE Days_Idle IS NULL OR Days_Idle > 90
