-- Calls and share of each exact outcome per month and rep.
WITH g AS (
  SELECT strftime(Date, '%Y-%m') AS Period, Rep_Name, Outcome, count(*) AS Calls
  FROM call_log WHERE Date IS NOT NULL AND Rep_Name IS NOT NULL GROUP BY 1, 2, 3
)
SELECT Period, Rep_Name, Outcome, Calls, Calls / sum(Calls) OVER (PARTITION BY Period, Rep_Name) AS Share FROM g
