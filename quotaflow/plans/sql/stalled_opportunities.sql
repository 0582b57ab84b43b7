-- Open deals that have been in their present stage for longer than the mean finished stay.
WITH velocity AS (
WITH h AS (
  SELECT *, lower(regexp_replace(Stage, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS k FROM stage_history WHERE Entered_At IS NOT NULL
), p AS (SELECT *, lag(k) OVER (PARTITION BY Opportunity_ID ORDER BY Entered_At, Change_ID) AS b FROM h),
s AS (SELECT *, lead(Entered_At) OVER (PARTITION BY Opportunity_ID ORDER BY Entered_At, Change_ID) AS e FROM p WHERE b IS DISTINCT FROM k)
SELECT k AS Stage, count(*) AS Stays, count(e) AS Finished, avg(epoch_us(e) - epoch_us(Entered_At)) / 86400e6 AS Avg_Days,
       count(DISTINCT s.Opportunity_ID) FILTER (WHERE Is_Won IS NOT NULL) AS Closed,
       count(DISTINCT s.Opportunity_ID) FILTER (WHERE Is_Won) AS Won,
       count(DISTINCT s.Opportunity_ID) FILTER (WHERE Is_Won) / nullif(count(DISTINCT s.Opportunity_ID) FILTER (WHERE Is_Won IS NOT NULL), 0) AS Win_Share
FROM s LEFT JOIN opportunities o ON o.Opportunity_ID = s.Opportunity_ID GROUP BY 1
), changes AS (
  SELECT *, lower(regexp_replace(Stage, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS k
  FROM stage_history WHERE Entered_At < TIMESTAMP '2026-01-01 00:00:00'
), marked AS (
  SELECT *, lag(k) OVER (PARTITION BY Opportunity_ID ORDER BY Entered_At, Change_ID) IS DISTINCT FROM k AS fresh FROM changes
), present AS (
  SELECT * FROM marked WHERE fresh
  QUALIFY row_number() OVER (PARTITION BY Opportunity_ID ORDER BY Entered_At DESC, Change_ID DESC) = 1
), stay AS (
  SELECT Opportunity_ID, k, date_diff('microsecond', Entered_At, TIMESTAMP '2026-01-01 00:00:00') / 86400e6 AS days FROM present
)
SELECT o.Opportunity_ID, o.Rep_Name, o.Account_ID, o.Amount, v.Stage, days AS Days_In_Stage, v.Avg_Days AS Usual_Days
FROM opportunities o JOIN stay ON stay.Opportunity_ID = o.Opportunity_ID JOIN velocity v ON v.Stage = stay.k
WHERE o.Is_Won IS NULL AND days > v.Avg_Days
