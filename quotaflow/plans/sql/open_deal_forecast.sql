-- Open deals per closing month and rep, their amount, and that amount weighted by the win share of their stage.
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
)
SELECT strftime(o.Close_Date, '%Y-%m') AS Month, o.Rep_Name, count(*) AS Deals,
       CAST(coalesce(sum(o.Amount), 0) AS DOUBLE) AS Amount,
       sum(coalesce(CAST(o.Amount AS DOUBLE), 0e0) * coalesce(v.Win_Share, 0e0)) AS Expected_Amount
FROM opportunities o
LEFT JOIN velocity v
  ON v.Stage = lower(regexp_replace(o.Stage, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'))
WHERE o.Is_Won IS NULL AND o.Rep_Name IS NOT NULL GROUP BY 1, 2
