-- Rows, rows without an account reference and rows naming no exported account, per child export.
WITH k AS (SELECT DISTINCT Account_ID FROM accounts WHERE Account_ID IS NOT NULL)
SELECT 'contacts' AS dataset, count(*) AS Rows, count(*) FILTER (WHERE Account_ID IS NULL) AS Null_Account,
       count(*) FILTER (WHERE Account_ID IS NOT NULL AND Account_ID NOT IN (SELECT Account_ID FROM k)) AS Orphans
FROM contacts
UNION ALL SELECT 'activities', count(*), count(*) FILTER (WHERE Account_ID IS NULL),
       count(*) FILTER (WHERE Account_ID IS NOT NULL AND Account_ID NOT IN (SELECT Account_ID FROM k)) FROM activities
UNION ALL SELECT 'prospects', count(*), count(*) FILTER (WHERE Account_ID IS NULL),
       count(*) FILTER (WHERE Account_ID IS NOT NULL AND Account_ID NOT IN (SELECT Account_ID FROM k)) FROM prospects
UNION ALL SELECT 'call_log', count(*), count(*) FILTER (WHERE Account_ID IS NULL),
       count(*) FILTER (WHERE Account_ID IS NOT NULL AND Account_ID NOT IN (SELECT Account_ID FROM k)) FROM call_log
UNION ALL SELECT 'opportunities', count(*), count(*) FILTER (WHERE Account_ID IS NULL),
       count(*) FILTER (WHERE Account_ID IS NOT NULL AND Account_ID NOT IN (SELECT Account_ID FROM k))
FROM opportunities
