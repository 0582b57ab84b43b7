-- Prospect names listed more than once.
SELECT Prospect_Name, count(*) AS Listings, count(DISTINCT Rep_Name) AS Reps, min(Prospect_ID) AS First_Prospect_ID
FROM prospects GROUP BY Prospect_Name HAVING count(*) > 1
