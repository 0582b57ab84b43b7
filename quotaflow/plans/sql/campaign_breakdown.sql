-- Per campaign on 2025-06-16: calls with an outcome, conversions, rate.
WITH b AS (
  SELECT Campaign_Type, count(Outcome) AS Calls, count(*) FILTER (WHERE Outcome = 'Converted') AS Conversions
  FROM call_log WHERE Date >= TIMESTAMP '2025-06-16 00:00:00' AND Date < TIMESTAMP '2025-06-17 00:00:00' AND Campaign_Type IS NOT NULL GROUP BY Campaign_Type
)
SELECT Campaign_Type, Calls, Conversions, CASE WHEN Calls = 0 THEN 0e0 ELSE printf('%.1f', Conversions / Calls * 100e0)::DOUBLE END AS Conversion_Rate FROM b
