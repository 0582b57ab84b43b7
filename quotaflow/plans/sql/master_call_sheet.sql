-- The capped call sheet built from the account master.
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
), mp AS (
  SELECT Account_ID, Account_Name AS Prospect_Name, Rep_Name, Territory, Campaign_Type, Last_Contact AS lc,
         CAST(Total_Interactions AS DOUBLE) AS ti, CAST(Company_Size AS DOUBLE) AS cs,
         CAST(Revenue_Potential AS DOUBLE) AS rp, coalesce(CASE WHEN isnan(Historical_Conversion_Rate) THEN NULL ELSE Historical_Conversion_Rate END, 0e0) AS hcr, Phone, Email
  FROM m
), e AS (
  SELECT *, floor(date_diff('microsecond', lc, TIMESTAMP '2026-01-01 00:00:00') / 86400000000e0) AS days FROM mp
), s AS (
  SELECT *,
    CASE WHEN lc IS NULL THEN 0e0
         ELSE printf('%.2f', greatest(0e0, 10e0 - days / 5e0) * 0.6e0 + least(10e0, ti / 2e0) * 0.4e0)::DOUBLE END AS E,
    printf('%.2f', least(10e0, cs / 100e0) * 0.40e0 + least(10e0, rp / 10000e0) * 0.35e0
                   + least(10e0, hcr * 10e0) * 0.25e0)::DOUBLE AS L,
    CASE Campaign_Type WHEN 'Subscription Winback' THEN 8e0 WHEN 'Expired with Payment' THEN 7e0
                       WHEN 'Acquisition Winback' THEN 6e0 ELSE 5e0 END AS F
  FROM e
), c AS (
  SELECT *, round_even((E * 0.40e0 + L * 0.35e0 + F * 0.25e0) * 100e0, 0) / 100e0 AS C FROM s
), t AS (
  SELECT *, CAST(CASE WHEN C >= 7e0 THEN 1 WHEN C >= 4.5e0 THEN 2 ELSE 3 END AS BIGINT) AS Tier FROM c
), k AS (
  SELECT *, row_number() OVER (PARTITION BY Rep_Name ORDER BY Tier, C DESC, Account_ID NULLS LAST) AS pos
  FROM t WHERE Rep_Name IS NOT NULL
)
SELECT Rep_Name, Territory, Prospect_Name, Campaign_Type, Tier, C AS Combined_Score, E AS Engagement_Score, L AS LTV_Score, F AS Fit_Score, lc AS Last_Contact, Phone, Email, Account_ID FROM k WHERE pos <= 25
