-- Qualified calls without another contact of the account in the 14 days after.
WITH c AS (
  SELECT Account_ID, CAST(Date AS DATE) AS d FROM call_log UNION SELECT Account_ID, CAST(CASE WHEN regexp_full_match(regexp_replace(Activity_Date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_strptime(regexp_replace(Activity_Date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS DATE) FROM activities
), q AS (
  SELECT DISTINCT Call_ID, CAST(Date AS DATE) AS Call_Day, Account_ID, Rep_Name, Territory FROM call_log
  WHERE Outcome = 'Qualified' AND Date IS NOT NULL AND Account_ID IS NOT NULL
), n AS (
  SELECT q.*, (SELECT min(c.d) FROM c WHERE c.Account_ID = q.Account_ID AND c.d > q.Call_Day AND c.d < DATE '2026-01-01') AS Next_Contact FROM q
)
SELECT * FROM n WHERE Call_Day + 14 < DATE '2026-01-01' AND (Next_Contact IS NULL OR Next_Contact > Call_Day + 14)
