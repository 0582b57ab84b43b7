-- Qualified calls without a follow-up known by the time of their alert, and when one became known.
WITH contacts AS (
  SELECT Account_ID, CAST(Date AS DATE) AS d, Logged_At AS known FROM call_log
  UNION ALL
  SELECT Account_ID, d, d FROM (SELECT Account_ID, CAST(CASE WHEN regexp_full_match(regexp_replace(Activity_Date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_strptime(regexp_replace(Activity_Date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS DATE) AS d FROM activities)
), calls AS (
  SELECT DISTINCT Call_ID, CAST(Date AS DATE) AS Call_Day, Account_ID, Rep_Name, Territory,
         greatest(CAST(CAST(Date AS DATE) + 15 AS TIMESTAMP), Logged_At) AS Alert_At
  FROM call_log WHERE Outcome = 'Qualified' AND Date < DATE '2025-12-18' AND Account_ID IS NOT NULL
), known AS (
  SELECT Call_ID, min(known) AS first FROM calls c JOIN contacts t ON t.Account_ID = c.Account_ID AND t.d > Call_Day AND t.d <= Call_Day + 14
  GROUP BY 1
)
SELECT c.*, first AS Withdrawn_At FROM calls c LEFT JOIN known USING (Call_ID) WHERE first IS NULL OR first >= Alert_At
