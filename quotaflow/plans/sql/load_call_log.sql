-- The sales log with calendar day and month keys.
SELECT *, CAST(Date AS DATE) AS Day, strftime(Date, '%Y-%m') AS Period FROM call_log
