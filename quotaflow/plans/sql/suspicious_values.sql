-- Rows hit by each range check over the raw exports.
SELECT 'accounts' AS dataset, 'Company_Size' AS "column", 'negative_size' AS "check",
       count(*) FILTER (WHERE Company_Size < 0 AND NOT isnan(Company_Size)) AS n FROM accounts
UNION ALL SELECT 'accounts', 'Historical_Conversion_Rate', 'rate_above_one',
       count(*) FILTER (WHERE Historical_Conversion_Rate > 1 AND NOT isnan(Historical_Conversion_Rate)) FROM accounts
UNION ALL SELECT 'accounts', 'Revenue_Potential', 'negative_revenue',
       count(*) FILTER (WHERE Revenue_Potential < 0 AND NOT isnan(Revenue_Potential)) FROM accounts
UNION ALL SELECT 'prospects', 'Historical_Conversion_Rate', 'rate_above_one',
       count(*) FILTER (WHERE Historical_Conversion_Rate > 1 AND NOT isnan(Historical_Conversion_Rate)) FROM prospects
UNION ALL SELECT 'prospects', 'Last_Contact', 'future_date',
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(regexp_replace(Last_Contact, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_strptime(regexp_replace(Last_Contact, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END > TIMESTAMP '2026-01-01 00:00:00')
  FROM prospects
UNION ALL SELECT 'activities', 'Activity_Date', 'future_date',
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(regexp_replace(Activity_Date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_strptime(regexp_replace(Activity_Date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END > TIMESTAMP '2026-01-01 00:00:00')
  FROM activities
UNION ALL SELECT 'call_log', 'Revenue', 'negative_revenue', count(*) FILTER (WHERE Revenue < 0) FROM call_log
UNION ALL SELECT 'call_log', 'Date', 'missing_date', count(*) FILTER (WHERE Date IS NULL) FROM call_log
