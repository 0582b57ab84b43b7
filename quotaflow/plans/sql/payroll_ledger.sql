-- Per pay run and statement: what is due by the end of the month, less what was paid before.
WITH rules AS (
  SELECT t.Territory,
         CASE WHEN cp.Territory IS NOT NULL THEN cp.retention_weight ELSE 0.6e0 END AS rw,
         CASE WHEN cp.Territory IS NOT NULL THEN cp.acquisition_weight ELSE 0.4e0 END AS aw,
         CASE WHEN cp.Territory IS NOT NULL THEN cp.retention_goal ELSE 50000e0 END AS rg,
         CASE WHEN cp.Territory IS NOT NULL THEN cp.acquisition_goal ELSE 30000e0 END AS ag,
         CASE WHEN cp.Territory IS NOT NULL THEN cp.base_rate ELSE 0.08e0 END AS br,
         cp.Territory IS NOT NULL AS Has_Rule
  FROM (SELECT Territory FROM comp_plan UNION SELECT Territory FROM call_log) t
  LEFT JOIN comp_plan cp ON cp.Territory = t.Territory
  WHERE t.Territory IS NOT NULL
), months AS (
  SELECT DISTINCT strftime(Logged_At, '%Y-%m') AS Pay_Month, strftime(Date, '%Y-%m') AS Period, Rep_Name, Territory
  FROM call_log WHERE Date IS NOT NULL AND Rep_Name IS NOT NULL AND Territory IS NOT NULL
), due AS (
  SELECT m.*, CAST(coalesce(sum(Revenue) FILTER (WHERE Revenue_Type = 'Retention'), 0) AS DOUBLE) AS R,
         CAST(coalesce(sum(Revenue) FILTER (WHERE Revenue_Type = 'Acquisition'), 0) AS DOUBLE) AS A
  FROM months m JOIN call_log l ON strftime(l.Date, '%Y-%m') = m.Period AND l.Rep_Name = m.Rep_Name AND l.Territory = m.Territory
    AND strftime(l.Logged_At, '%Y-%m') <= m.Pay_Month GROUP BY ALL
), priced AS (
  SELECT d.Pay_Month, d.Period, d.Rep_Name, d.Territory, round_even((d.R * r.br * r.rw + d.A * r.br * r.aw) * 100e0, 0) / 100e0 AS Due
  FROM due d JOIN rules r ON r.Territory = d.Territory
), paid AS (
  SELECT *, coalesce(lag(Due) OVER (PARTITION BY Period, Rep_Name, Territory ORDER BY Pay_Month), 0) AS Paid_Before FROM priced
)
SELECT Pay_Month, Period, Rep_Name, Territory, Period < Pay_Month AS Correction, Paid_Before, Due,
       round(Due - Paid_Before, 2) AS Amount FROM paid
