-- Retention and acquisition revenue per month, rep and territory.
WITH split AS (
  SELECT strftime(Date, '%Y-%m') AS Period, Rep_Name, Territory, count(*) AS Rows,
         CAST(coalesce(sum(Revenue) FILTER (WHERE Revenue_Type = 'Retention'), 0) AS DOUBLE) AS R,
         CAST(coalesce(sum(Revenue) FILTER (WHERE Revenue_Type = 'Acquisition'), 0) AS DOUBLE) AS A
  FROM call_log WHERE Date IS NOT NULL AND Rep_Name IS NOT NULL AND Territory IS NOT NULL
  GROUP BY ALL
)
SELECT Period, Rep_Name, Territory, Rows, R AS Retention_Revenue, A AS Acquisition_Revenue FROM split
