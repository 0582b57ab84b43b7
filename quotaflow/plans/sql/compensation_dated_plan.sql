-- Commission statements under the rule in force on the first day of each month.
WITH split AS (
  SELECT strftime(Date, '%Y-%m') AS Period, Rep_Name, Territory, count(*) AS Rows,
         CAST(coalesce(sum(Revenue) FILTER (WHERE Revenue_Type = 'Retention'), 0) AS DOUBLE) AS R,
         CAST(coalesce(sum(Revenue) FILTER (WHERE Revenue_Type = 'Acquisition'), 0) AS DOUBLE) AS A
  FROM call_log WHERE Date IS NOT NULL AND Rep_Name IS NOT NULL AND Territory IS NOT NULL
  GROUP BY ALL
), rules AS (
  SELECT s.Period, s.Territory, h.Rule_ID,
         CASE WHEN h.Rule_ID IS NOT NULL THEN h.retention_weight ELSE 0.6e0 END AS rw,
         CASE WHEN h.Rule_ID IS NOT NULL THEN h.acquisition_weight ELSE 0.4e0 END AS aw,
         CASE WHEN h.Rule_ID IS NOT NULL THEN h.retention_goal ELSE 50000e0 END AS rg,
         CASE WHEN h.Rule_ID IS NOT NULL THEN h.acquisition_goal ELSE 30000e0 END AS ag,
         CASE WHEN h.Rule_ID IS NOT NULL THEN h.base_rate ELSE 0.08e0 END AS br
  FROM (SELECT DISTINCT Period, Territory FROM split) s
  LEFT JOIN comp_plan_history h ON h.Territory = s.Territory AND h.Valid_From <= CAST(s.Period || '-01' AS DATE)
  QUALIFY row_number() OVER (PARTITION BY s.Period, s.Territory ORDER BY h.Valid_From DESC NULLS LAST, h.Rule_ID DESC) = 1
), stmt AS (
  SELECT s.Period, s.Rep_Name, s.Territory, r.Rule_ID, s.R AS Retention_Revenue, s.A AS Acquisition_Revenue,
         round_even(s.R * r.br * r.rw * 100e0, 0) / 100e0 AS Retention_Commission,
         round_even(s.A * r.br * r.aw * 100e0, 0) / 100e0 AS Acquisition_Commission,
         round_even((s.R * r.br * r.rw + s.A * r.br * r.aw) * 100e0, 0) / 100e0 AS Total_Commission,
         CASE WHEN r.rg IS NULL OR r.rg = 0 THEN 0e0 ELSE round_even(s.R / r.rg * 100e0 * 10e0, 0) / 10e0 END
           AS Retention_Goal_Pct,
         CASE WHEN r.ag IS NULL OR r.ag = 0 THEN 0e0 ELSE round_even(s.A / r.ag * 100e0 * 10e0, 0) / 10e0 END
           AS Acquisition_Goal_Pct
  FROM split s JOIN rules r ON r.Territory = s.Territory AND r.Period = s.Period
)
SELECT * FROM stmt
