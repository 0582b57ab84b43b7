-- Rep names in the exports missing from the roster, with the likely roster name.
WITH names AS (
  SELECT 'prospects' AS dataset, Rep_Name AS Name FROM prospects
  UNION ALL SELECT 'accounts', Rep_Name FROM accounts
  UNION ALL SELECT 'call_log', Rep_Name FROM call_log
  UNION ALL SELECT 'activities', Owner FROM activities
), used AS (
  SELECT dataset, Name, count(*) AS Rows FROM names WHERE Name IS NOT NULL GROUP BY ALL
), near AS (
  SELECT lower(regexp_replace(Rep_Name, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS k, min(Rep_Name) AS Near_Match
  FROM sales_reps GROUP BY 1
)
SELECT u.dataset, u.Name, u.Rows, n.Near_Match
FROM used u LEFT JOIN near n ON n.k = lower(regexp_replace(u.Name, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'))
WHERE u.Name NOT IN (SELECT Rep_Name FROM sales_reps)
