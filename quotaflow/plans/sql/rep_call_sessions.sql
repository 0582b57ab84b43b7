-- Calling blocks: a call more than 30 minutes after the rep's previous one starts a new block.
WITH calls AS (
  SELECT DISTINCT Call_ID, Rep_Name, Date, Outcome, Duration_Sec FROM call_log WHERE Date IS NOT NULL AND Rep_Name IS NOT NULL
), marked AS (
  SELECT *, coalesce(Date > lag(Date) OVER w + INTERVAL 30 MINUTE, false) AS starts FROM calls WINDOW w AS (PARTITION BY Rep_Name ORDER BY Date, Call_ID)
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY Rep_Name ORDER BY Date, Call_ID) AS block FROM marked
)
SELECT Rep_Name, min(Date) AS Started_At, max(Date) AS Ended_At, count(*) AS Calls,
       count(*) FILTER (WHERE Outcome IN ('Connected', 'Qualified', 'Converted')) AS Reached,
       count(*) FILTER (WHERE Outcome = 'Converted') AS Conversions, coalesce(sum(Duration_Sec), 0) AS Talk_Sec
FROM numbered GROUP BY Rep_Name, block
