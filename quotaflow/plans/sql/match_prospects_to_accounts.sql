-- Accounts that a single name, phone or email key of a listing without account identifies.
WITH space AS (SELECT '[\s\p{Z}\x{1c}-\x{1f}\x{85}]+' AS s), held AS (
  SELECT DISTINCT 'n' AS kind, lower(regexp_replace(regexp_replace(Account_Name, '^' || s || '|' || s || '$', '', 'g'), s, ' ', 'g')) AS key, Account_ID
  FROM accounts, space WHERE Account_ID IS NOT NULL
  UNION SELECT kind, key, Account_ID FROM (
    SELECT Account_ID, unnest([
      {'kind': 'p', 'key': regexp_replace(regexp_replace(regexp_extract(Phone, '^[^\p{L}]*'), '[^0-9]', '', 'g'), '^1([0-9]{10})$', '\1')},
      {'kind': 'e', 'key': lower(regexp_replace(Email, '^' || s || '|' || s || '$', '', 'g'))}], recursive := true)
    FROM contacts, space WHERE Account_ID IN (SELECT Account_ID FROM accounts))
  WHERE CASE kind WHEN 'p' THEN length(key) = 10 ELSE regexp_full_match(key, '[^@]+@[^@]+') END
), single AS (
  SELECT kind, key, min(Account_ID) AS found FROM held WHERE key IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT Account_ID) = 1
), matched AS (
  SELECT Prospect_ID, n.found AS By_Name, p.found AS By_Phone, e.found AS By_Email
  FROM (SELECT * FROM prospects, space WHERE Account_ID IS NULL) l
  LEFT JOIN single n ON n.kind = 'n' AND n.key = lower(regexp_replace(regexp_replace(Prospect_Name, '^' || s || '|' || s || '$', '', 'g'), s, ' ', 'g'))
  LEFT JOIN single p ON p.kind = 'p' AND p.key = regexp_replace(regexp_replace(regexp_extract(Phone, '^[^\p{L}]*'), '[^0-9]', '', 'g'), '^1([0-9]{10})$', '\1')
  LEFT JOIN single e ON e.kind = 'e' AND e.key = lower(regexp_replace(Email, '^' || s || '|' || s || '$', '', 'g'))
)
SELECT Prospect_ID, CASE WHEN least(By_Name, By_Phone, By_Email) = greatest(By_Name, By_Phone, By_Email) THEN least(By_Name, By_Phone, By_Email) END AS Account_ID,
       By_Name, By_Phone, By_Email FROM matched WHERE coalesce(By_Name, By_Phone, By_Email) IS NOT NULL
