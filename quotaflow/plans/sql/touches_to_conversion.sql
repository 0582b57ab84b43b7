-- First conversion of each account and what led to it.
WITH w AS (
  SELECT DISTINCT ON (Account_ID) Account_ID, Call_ID, Date AS Converted_At, Rep_Name, Campaign_Type FROM call_log
  WHERE Account_ID IS NOT NULL AND Date IS NOT NULL AND Outcome = 'Converted' ORDER BY Account_ID, Date, Call_ID
), c AS (
  SELECT w.Account_ID, count(DISTINCT l.Call_ID) AS n, min(CAST(l.Date AS DATE)) AS d
  FROM w JOIN call_log l ON l.Account_ID = w.Account_ID AND l.Date < w.Converted_At GROUP BY 1
), a AS (
  SELECT w.Account_ID, count(DISTINCT t.Activity_ID) AS n, min(t.d) AS d
  FROM w JOIN (SELECT Account_ID, Activity_ID, CAST(CASE WHEN regexp_full_match(regexp_replace(Activity_Date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_strptime(regexp_replace(Activity_Date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS DATE) AS d FROM activities) t
    ON t.Account_ID = w.Account_ID AND t.d < CAST(w.Converted_At AS DATE) GROUP BY 1
)
SELECT w.*, coalesce(c.n, 0) AS Calls_Before, coalesce(a.n, 0) AS Activities_Before,
       coalesce(least(c.d, a.d), CAST(Converted_At AS DATE)) AS First_Touch,
       CAST(Converted_At AS DATE) - coalesce(least(c.d, a.d), CAST(Converted_At AS DATE)) AS Days_To_Convert
FROM w LEFT JOIN c USING (Account_ID) LEFT JOIN a USING (Account_ID)
