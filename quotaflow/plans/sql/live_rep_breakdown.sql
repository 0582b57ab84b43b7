-- Per day and rep: calls with an outcome, conversions and revenue over the whole log.
SELECT CAST(Date AS DATE) AS date, Rep_Name, count(Outcome) AS Calls,
       count(*) FILTER (WHERE Outcome = 'Converted') AS Conversions, CAST(coalesce(sum(Revenue), 0) AS DOUBLE) AS Revenue
FROM call_log WHERE Date IS NOT NULL AND Rep_Name IS NOT NULL GROUP BY 1, 2
