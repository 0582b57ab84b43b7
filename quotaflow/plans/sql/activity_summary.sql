-- Per non-null account: activity counts by exact kind, first and last parsed date.
SELECT Account_ID,
       count(Activity_ID) AS Total_Interactions,
       max(d) AS Last_Contact,
       min(d) AS First_Contact,
       count(*) FILTER (WHERE Activity_Type = 'Call') AS Calls,
       count(*) FILTER (WHERE Activity_Type = 'Email') AS Emails,
       count(*) FILTER (WHERE Activity_Type = 'Meeting') AS Meetings
FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(Activity_Date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_strptime(regexp_replace(Activity_Date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS d FROM activities)
WHERE Account_ID IS NOT NULL
GROUP BY Account_ID
