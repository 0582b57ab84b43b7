-- Prospects with the contact date parsed and the scoring numbers zero-filled.
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(Last_Contact, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_strptime(regexp_replace(Last_Contact, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS lc, coalesce(CASE WHEN isnan(Total_Interactions) THEN NULL ELSE Total_Interactions END, 0e0) AS ti, coalesce(CASE WHEN isnan(Company_Size) THEN NULL ELSE Company_Size END, 0e0) AS cs,
         coalesce(CASE WHEN isnan(Revenue_Potential) THEN NULL ELSE Revenue_Potential END, 0e0) AS rp, coalesce(CASE WHEN isnan(Historical_Conversion_Rate) THEN NULL ELSE Historical_Conversion_Rate END, 0e0) AS hcr
  FROM prospects
)
SELECT Prospect_ID, Prospect_Name, Rep_Name, Territory, Campaign_Type, lc AS Last_Contact, ti AS Total_Interactions,
       cs AS Company_Size, rp AS Revenue_Potential, hcr AS Historical_Conversion_Rate, Phone, Email, Account_ID
FROM p
