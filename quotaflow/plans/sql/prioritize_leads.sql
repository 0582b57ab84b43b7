-- Lead ranking of every account of the master.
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
), e AS (
  SELECT *, floor(date_diff('microsecond', Last_Contact, TIMESTAMP '2026-01-01 00:00:00') / 86400000000e0) AS days,
         (CASE WHEN Calls > 0 THEN 1 ELSE 0 END + CASE WHEN Emails > 0 THEN 1 ELSE 0 END
          + CASE WHEN Meetings > 0 THEN 1 ELSE 0 END) AS k,
         CASE WHEN isnan(Historical_Conversion_Rate) THEN NULL ELSE Historical_Conversion_Rate END AS hcr
  FROM m
), s AS (
  SELECT *,
    CASE WHEN Last_Contact IS NULL THEN 0e0
         ELSE printf('%.2f', least(10e0, greatest(0e0, 10e0 - days / 5e0) * 0.5e0
                                         + least(10e0, Total_Interactions / 2e0) * 0.3e0 + 0.5e0 * k))::DOUBLE
    END AS E_,
    printf('%.2f', least(10e0, Company_Size / 100e0) * 0.40e0 + least(10e0, Revenue_Potential / 10000e0) * 0.35e0
                   + coalesce(least(10e0, hcr * 10e0), 10e0) * 0.25e0)::DOUBLE AS L_,
    least(10e0, CASE Campaign_Type WHEN 'Subscription Winback' THEN 8e0 WHEN 'Expired with Payment' THEN 7e0
                                   WHEN 'Acquisition Winback' THEN 6e0 ELSE 5e0 END
                + CASE WHEN Revenue_Potential > 5000 THEN 1e0 ELSE 0e0 END) AS F_
  FROM e
), c AS (
  SELECT *, round_even((E_ * 0.40e0 + L_ * 0.35e0 + F_ * 0.25e0) * 100e0, 0) / 100e0 AS P_ FROM s
)
SELECT Account_ID, Account_Name, Territory, Rep_Name, Campaign_Type, Industry, Created_Date, Last_Activity_Date,
       Company_Size, Revenue_Potential, Historical_Conversion_Rate, Export_Seq, Full_Name, Phone, Email,
       Total_Interactions, Last_Contact, First_Contact, Calls, Emails, Meetings,
       E_ AS Engagement_Score, L_ AS LTV_Score, F_ AS Fit_Score, P_ AS Priority_Score,
       dense_rank() OVER (ORDER BY P_ DESC) AS Priority_Rank,
       CASE WHEN E_ >= 7 AND L_ >= 7 THEN 'Schedule demo / close call'
            WHEN E_ >= 5 AND coalesce(days, 999) <= 14 THEN 'Follow-up call — warm lead'
            WHEN L_ >= 7 AND E_ < 5 THEN 'Re-engage: personalized email + value prop'
            WHEN coalesce(days, 999) > 30 THEN 'Winback sequence — email drip'
            ELSE 'Standard outreach call' END AS Next_Action
FROM c
