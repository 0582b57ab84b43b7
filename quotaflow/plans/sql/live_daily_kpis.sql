-- Daily KPIs of every logged day, as the live job ends after the whole log has streamed in.
WITH k AS (
  SELECT CAST(Date AS DATE) AS date, count(*) AS total_calls,
         count(*) FILTER (WHERE Outcome = 'Connected') AS connects,
         count(*) FILTER (WHERE Outcome = 'Qualified') AS qualified,
         count(*) FILTER (WHERE Outcome = 'Converted') AS converted,
         CAST(coalesce(sum(Revenue), 0) AS DOUBLE) AS revenue
  FROM call_log WHERE Date IS NOT NULL GROUP BY 1
)
SELECT date, total_calls, connects, qualified, converted, revenue,
       CASE WHEN total_calls = 0 THEN 0e0 ELSE printf('%.1f', converted / total_calls * 100e0)::DOUBLE END
         AS conversion_rate,
       CASE WHEN total_calls = 0 THEN 0e0 ELSE printf('%.1f', connects / total_calls * 100e0)::DOUBLE END
         AS connect_rate
FROM k
