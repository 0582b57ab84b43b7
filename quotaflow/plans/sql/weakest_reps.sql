-- Per territory, the three reps with the lowest June 2025 conversion rate.
WITH g AS (
  SELECT Territory, Rep_Name, count(Outcome) AS Calls, count(*) FILTER (WHERE Outcome = 'Converted') AS Conversions
  FROM call_log
  WHERE Date >= TIMESTAMP '2025-06-01 00:00:00' AND Date < TIMESTAMP '2025-07-01 00:00:00'
    AND Rep_Name IS NOT NULL AND Territory IS NOT NULL
  GROUP BY ALL HAVING count(Outcome) > 0
), r AS (
  SELECT *, Conversions / Calls AS Rate,
         row_number() OVER (PARTITION BY Territory ORDER BY Conversions / Calls, Calls DESC, Rep_Name) AS Position
  FROM g
)
SELECT Territory, Position, Rep_Name, Calls, Conversions, Rate FROM r WHERE Position <= 3
