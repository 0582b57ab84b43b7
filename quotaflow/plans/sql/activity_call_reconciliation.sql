-- Per account and month of 2025: distinct CRM call activities against distinct dialer calls.
WITH crm AS (
  SELECT Account_ID, strftime(d, '%Y-%m') AS Month, count(DISTINCT Activity_ID) AS n
  FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(Activity_Date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_strptime(regexp_replace(Activity_Date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS d FROM activities)
  WHERE Account_ID IS NOT NULL AND Activity_Type = 'Call' AND d >= TIMESTAMP '2025-01-01 00:00:00'
    AND d < TIMESTAMP '2026-01-01 00:00:00'
  GROUP BY 1, 2
), dialer AS (
  SELECT Account_ID, strftime(Date, '%Y-%m') AS Month, count(DISTINCT Call_ID) AS n
  FROM call_log
  WHERE Account_ID IS NOT NULL AND Date >= TIMESTAMP '2025-01-01 00:00:00' AND Date < TIMESTAMP '2026-01-01 00:00:00'
  GROUP BY 1, 2
)
SELECT coalesce(c.Account_ID, d.Account_ID) AS Account_ID, coalesce(c.Month, d.Month) AS Month,
       coalesce(c.n, 0) AS Crm_Calls, coalesce(d.n, 0) AS Dialer_Calls, coalesce(d.n, 0) - coalesce(c.n, 0) AS Difference
FROM crm c FULL OUTER JOIN dialer d ON c.Account_ID = d.Account_ID AND c.Month = d.Month
