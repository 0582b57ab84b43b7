-- Statements and total payable of 2025-06.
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
), split AS (
  SELECT strftime(Date, '%Y-%m') AS Period, Rep_Name, Territory, count(*) AS Rows,
         CAST(coalesce(sum(Revenue) FILTER (WHERE Revenue_Type = 'Retention'), 0) AS DOUBLE) AS R,
         CAST(coalesce(sum(Revenue) FILTER (WHERE Revenue_Type = 'Acquisition'), 0) AS DOUBLE) AS A
  FROM call_log WHERE Date IS NOT NULL AND Rep_Name IS NOT NULL AND Territory IS NOT NULL
  GROUP BY ALL
), stmt AS (
  SELECT s.Period, s.Rep_Name, s.Territory, s.R AS Retention_Revenue, s.A AS Acquisition_Revenue,
         round_even(s.R * r.br * r.rw * 100e0, 0) / 100e0 AS Retention_Commission,
         round_even(s.A * r.br * r.aw * 100e0, 0) / 100e0 AS Acquisition_Commission,
         round_even((s.R * r.br * r.rw + s.A * r.br * r.aw) * 100e0, 0) / 100e0 AS Total_Commission,
         CASE WHEN r.rg IS NULL OR r.rg = 0 THEN 0e0 ELSE round_even(s.R / r.rg * 100e0 * 10e0, 0) / 10e0 END
           AS Retention_Goal_Pct,
         CASE WHEN r.ag IS NULL OR r.ag = 0 THEN 0e0 ELSE round_even(s.A / r.ag * 100e0 * 10e0, 0) / 10e0 END
           AS Acquisition_Goal_Pct
  FROM split s JOIN rules r ON r.Territory = s.Territory
)
SELECT '2025-06' AS Period, count(*) AS Statements,
       CAST(coalesce(sum(CAST(Total_Commission AS DECIMAL(18,2))), 0) AS DOUBLE) AS Total_Commission
FROM stmt WHERE Period = '2025-06'
