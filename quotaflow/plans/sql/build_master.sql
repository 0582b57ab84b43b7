-- One row per account key with its primary contact and activity counts; counts zero-filled and truncated.
WITH a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Account_ID ORDER BY Export_Seq) AS rn FROM accounts)
  WHERE rn = 1
), c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Contact_ID ORDER BY Export_Seq) AS rn FROM contacts)
  WHERE rn = 1
), p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Account_ID ORDER BY Contact_ID NULLS LAST) AS pn FROM c)
  WHERE pn = 1
), s AS (
  SELECT Account_ID, count(Activity_ID) AS ti, max(d) AS last_c, min(d) AS first_c,
         count(*) FILTER (WHERE Activity_Type = 'Call') AS calls,
         count(*) FILTER (WHERE Activity_Type = 'Email') AS emails,
         count(*) FILTER (WHERE Activity_Type = 'Meeting') AS meetings
  FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(Activity_Date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_strptime(regexp_replace(Activity_Date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS d FROM activities)
  WHERE Account_ID IS NOT NULL GROUP BY Account_ID
)
SELECT a.Account_ID, a.Account_Name, a.Territory, a.Rep_Name, a.Campaign_Type, a.Industry,
       CASE WHEN regexp_full_match(regexp_replace(a.Created_Date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_strptime(regexp_replace(a.Created_Date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS Created_Date,
       CASE WHEN regexp_full_match(regexp_replace(a.Last_Activity_Date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_strptime(regexp_replace(a.Last_Activity_Date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS Last_Activity_Date,
       CAST(trunc(coalesce(CASE WHEN isnan(a.Company_Size) THEN NULL ELSE a.Company_Size END, 0e0)) AS BIGINT) AS Company_Size,
       CAST(trunc(coalesce(CASE WHEN isnan(a.Revenue_Potential) THEN NULL ELSE a.Revenue_Potential END, 0e0)) AS BIGINT) AS Revenue_Potential,
       a.Historical_Conversion_Rate, a.Export_Seq,
       p.Full_Name, p.Phone, p.Email,
       coalesce(s.ti, 0) AS Total_Interactions, s.last_c AS Last_Contact, s.first_c AS First_Contact,
       coalesce(s.calls, 0) AS Calls, coalesce(s.emails, 0) AS Emails, coalesce(s.meetings, 0) AS Meetings
FROM a
LEFT JOIN p ON a.Account_ID IS NOT DISTINCT FROM p.Account_ID
LEFT JOIN s ON a.Account_ID = s.Account_ID
