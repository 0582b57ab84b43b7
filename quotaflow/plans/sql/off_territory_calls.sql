-- Per roster rep and month: calls logged outside the rep's home territory.
WITH j AS (
  SELECT c.*, r.Territory AS Home_Territory,
         c.Territory IS NOT NULL AND c.Territory <> r.Territory AS off
  FROM call_log c JOIN sales_reps r ON c.Rep_Name = r.Rep_Name
  WHERE c.Date IS NOT NULL
)
SELECT Rep_Name, strftime(Date, '%Y-%m') AS Month, Home_Territory, count(*) FILTER (WHERE off) AS Calls,
       count(DISTINCT Territory) FILTER (WHERE off) AS Territories,
       CAST(coalesce(sum(Revenue) FILTER (WHERE off), 0) AS DOUBLE) AS Revenue, count(*) AS All_Calls,
       count(*) FILTER (WHERE off) / count(*) AS Share
FROM j GROUP BY Rep_Name, Month, Home_Territory HAVING count(*) FILTER (WHERE off) > 0
