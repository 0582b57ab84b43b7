-- First exported record per contact key (null is one key).
SELECT Contact_ID, Account_ID, Full_Name, Phone, Email, Export_Seq
FROM (SELECT *, row_number() OVER (PARTITION BY Contact_ID ORDER BY Export_Seq) AS rn FROM contacts)
WHERE rn = 1
