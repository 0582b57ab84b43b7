-- Lowest deduplicated contact id per account (null account is one group, null id last).
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Contact_ID ORDER BY Export_Seq) AS rn FROM contacts)
  WHERE rn = 1
)
SELECT Account_ID, Contact_ID, Full_Name, Phone, Email
FROM (SELECT *, row_number() OVER (PARTITION BY Account_ID ORDER BY Contact_ID NULLS LAST) AS pn FROM c)
WHERE pn = 1
