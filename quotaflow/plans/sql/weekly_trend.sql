-- Calls, conversions and rate per day from 2025-06-10 to 2025-06-16.
WITH b AS (
  SELECT CAST(Date AS DATE) AS Date, count(Outcome) AS Calls,
         count(*) FILTER (WHERE Outcome = 'Converted') AS Conversions
  FROM call_log
  WHERE Date >= TIMESTAMP '2025-06-10 00:00:00' AND Date < TIMESTAMP '2025-06-17 00:00:00'
  GROUP BY 1
)
SELECT Date, Calls, Conversions, CASE WHEN Calls <> 0 THEN round_even(Conversions / Calls * 100e0 * 10e0, 0) / 10e0 END AS Conversion_Rate FROM b
