-- Reach and talk time per territory, weekday and hour, one row per call.
WITH c AS (
  SELECT DISTINCT ON (Call_ID) * FROM call_log WHERE Date IS NOT NULL AND Territory IS NOT NULL AND Outcome IS NOT NULL
)
SELECT Territory, isodow(Date) AS Weekday, hour(Date) AS Hour, count(*) AS Calls,
       count(*) FILTER (WHERE Outcome IN ('Connected', 'Qualified', 'Converted')) AS Reached,
       count(*) FILTER (WHERE Outcome IN ('Connected', 'Qualified', 'Converted')) / count(*) AS Reach_Rate,
       avg(Duration_Sec) FILTER (WHERE Outcome IN ('Connected', 'Qualified', 'Converted')) AS Avg_Talk_Sec
FROM c GROUP BY ALL
