-- Headline KPIs of 2025-06-16.
WITH k AS (
  SELECT count(*) AS total_calls,
         count(*) FILTER (WHERE Outcome = 'Connected') AS connects,
         count(*) FILTER (WHERE Outcome = 'Qualified') AS qualified,
         count(*) FILTER (WHERE Outcome = 'Converted') AS converted,
         CAST(coalesce(sum(Revenue), 0) AS DOUBLE) AS revenue
  FROM call_log WHERE Date >= TIMESTAMP '2025-06-16 00:00:00' AND Date < TIMESTAMP '2025-06-17 00:00:00'
)
SELECT DATE '2025-06-16' AS date, total_calls, connects, qualified, converted, revenue,
       CASE WHEN total_calls = 0 THEN 0e0 ELSE printf('%.1f', converted / total_calls * 100e0)::DOUBLE END AS conversion_rate, CASE WHEN total_calls = 0 THEN 0e0 ELSE printf('%.1f', connects / total_calls * 100e0)::DOUBLE END AS connect_rate
FROM k
