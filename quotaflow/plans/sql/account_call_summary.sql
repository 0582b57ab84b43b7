-- Per account referenced by the log: calls, conversions, revenue, first and last call.
SELECT Account_ID, count(*) AS Calls, count(*) FILTER (WHERE Outcome = 'Converted') AS Conversions,
       CAST(coalesce(sum(Revenue), 0) AS DOUBLE) AS Revenue, min(Date) AS First_Call, max(Date) AS Last_Call
FROM call_log WHERE Account_ID IS NOT NULL GROUP BY Account_ID
