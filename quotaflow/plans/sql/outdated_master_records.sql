-- Accounts whose first and last exported records name different owners, territories or campaigns.
WITH f AS (SELECT DISTINCT ON (Account_ID) * FROM accounts WHERE Account_ID IS NOT NULL ORDER BY Account_ID, Export_Seq),
     l AS (SELECT DISTINCT ON (Account_ID) * FROM accounts WHERE Account_ID IS NOT NULL ORDER BY Account_ID, Export_Seq DESC),
     n AS (SELECT Account_ID, count(*) AS Records FROM accounts GROUP BY 1)
SELECT f.Account_ID, f.Account_Name, n.Records, f.Rep_Name AS Kept_Rep_Name, l.Rep_Name AS Latest_Rep_Name,
       f.Territory AS Kept_Territory, l.Territory AS Latest_Territory,
       f.Campaign_Type AS Kept_Campaign_Type, l.Campaign_Type AS Latest_Campaign_Type
FROM f JOIN l USING (Account_ID) JOIN n USING (Account_ID)
WHERE f.Rep_Name IS DISTINCT FROM l.Rep_Name OR f.Territory IS DISTINCT FROM l.Territory
   OR f.Campaign_Type IS DISTINCT FROM l.Campaign_Type
