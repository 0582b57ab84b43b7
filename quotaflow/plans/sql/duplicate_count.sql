-- Rows, distinct keys (nulls as one key) and removable duplicates of accounts and contacts.
SELECT 'accounts' AS dataset, 'Account_ID' AS key_column, count(*) AS Rows,
       (SELECT count(*) FROM (SELECT DISTINCT Account_ID FROM accounts)) AS Keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT Account_ID FROM accounts)) AS Duplicates
FROM accounts
UNION ALL
SELECT 'contacts', 'Contact_ID', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT Contact_ID FROM contacts)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT Contact_ID FROM contacts))
FROM contacts
