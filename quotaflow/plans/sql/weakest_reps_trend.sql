-- The three weakest reps per month and territory, with their next month.
WITH m AS (
  SELECT strftime(Date, '%Y-%m') AS Period, Territory, Rep_Name, count(Outcome) AS Calls,
         count(*) FILTER (WHERE Outcome = 'Converted') AS Conversions
  FROM call_log WHERE Date IS NOT NULL AND Territory IS NOT NULL AND Rep_Name IS NOT NULL GROUP BY ALL HAVING count(Outcome) > 0
), r AS (
  SELECT *, Conversions / Calls AS Rate, row_number() OVER (PARTITION BY Period, Territory ORDER BY Conversions / Calls, Calls DESC, Rep_Name) AS Position FROM m
)
SELECT r.Period, r.Territory, r.Position, r.Rep_Name, r.Calls, r.Conversions, r.Rate,
       coalesce(n.Calls, 0) AS Next_Calls, coalesce(n.Conversions, 0) AS Next_Conversions, n.Conversions / n.Calls AS Next_Rate,
       n.Conversions / n.Calls - r.Rate AS Rate_Change, n.Conversions / n.Calls > r.Rate AS Improved
FROM r LEFT JOIN m n ON n.Territory = r.Territory AND n.Rep_Name = r.Rep_Name
  AND n.Period = strftime(CAST(r.Period || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m')
WHERE r.Position <= 3
