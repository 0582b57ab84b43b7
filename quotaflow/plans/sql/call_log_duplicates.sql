-- Call ids posted more than once, with copies and distinct versions.
SELECT Call_ID, count(*) AS Copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM call_log c2 WHERE c2.Call_ID = c.Call_ID)) AS Versions
FROM call_log c GROUP BY Call_ID HAVING count(*) > 1
