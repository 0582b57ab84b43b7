-- Per rep on 2025-06-16: calls with an outcome, conversions, revenue.
SELECT Rep_Name, count(Outcome) AS Calls, count(*) FILTER (WHERE Outcome = 'Converted') AS Conversions,
       CAST(coalesce(sum(Revenue), 0) AS DOUBLE) AS Revenue
FROM call_log WHERE Date >= TIMESTAMP '2025-06-16 00:00:00' AND Date < TIMESTAMP '2025-06-17 00:00:00' AND Rep_Name IS NOT NULL GROUP BY Rep_Name
