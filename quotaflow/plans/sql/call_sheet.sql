-- At most 25 prospects per rep in sheet order (tier, score descending, id).
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(Last_Contact, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_strptime(regexp_replace(Last_Contact, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS lc,
         coalesce(CASE WHEN isnan(Total_Interactions) THEN NULL ELSE Total_Interactions END, 0e0) AS ti, coalesce(CASE WHEN isnan(Company_Size) THEN NULL ELSE Company_Size END, 0e0) AS cs,
         coalesce(CASE WHEN isnan(Revenue_Potential) THEN NULL ELSE Revenue_Potential END, 0e0) AS rp, coalesce(CASE WHEN isnan(Historical_Conversion_Rate) THEN NULL ELSE Historical_Conversion_Rate END, 0e0) AS hcr
  FROM prospects
), e AS (
  SELECT *, floor(date_diff('microsecond', lc, TIMESTAMP '2026-01-01 00:00:00') / 86400000000e0) AS days FROM p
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
), sheet AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY Rep_Name ORDER BY Tier, C DESC, Prospect_ID) AS pos FROM t
    WHERE Rep_Name IS NOT NULL)
  WHERE pos <= 25
)
SELECT Rep_Name, Territory, Prospect_Name, Campaign_Type, Tier, C AS Combined_Score, E AS Engagement_Score,
       L AS LTV_Score, F AS Fit_Score, lc AS Last_Contact, Phone, Email, Prospect_ID
FROM sheet
