-- Share of calls that convert after each sequence of one to three outcomes of the same account.
WITH calls AS (
  SELECT DISTINCT Call_ID, Account_ID, Date, Outcome FROM call_log
  WHERE Date IS NOT NULL AND Account_ID IS NOT NULL AND Outcome IS NOT NULL
), behind AS (
  SELECT Outcome, lag(Outcome, 1) OVER w AS o1, lag(Outcome, 2) OVER w AS o2, lag(Outcome, 3) OVER w AS o3
  FROM calls WINDOW w AS (PARTITION BY Account_ID ORDER BY Date, Call_ID)
), sequences AS (
  SELECT NULL AS Third_Last, NULL AS Second_Last, o1 AS Last_Outcome, Outcome FROM behind WHERE o1 IS NOT NULL
  UNION ALL SELECT NULL, o2, o1, Outcome FROM behind WHERE o2 IS NOT NULL
  UNION ALL SELECT o3, o2, o1, Outcome FROM behind WHERE o3 IS NOT NULL
)
SELECT Third_Last, Second_Last, Last_Outcome, count(*) AS Next_Calls, count(*) FILTER (WHERE Outcome = 'Converted') AS Conversions,
       count(*) FILTER (WHERE Outcome = 'Converted') / count(*) AS Conversion_Rate
FROM sequences GROUP BY 1, 2, 3
