-- June 2025 commission before June 16 and its straight-line projection to month end.
WITH rules AS (
  SELECT t.Territory,
         CASE WHEN cp.Territory IS NOT NULL THEN cp.retention_weight ELSE 0.6e0 END AS rw,
         CASE WHEN cp.Territory IS NOT NULL THEN cp.acquisition_weight ELSE 0.4e0 END AS aw,
         CASE WHEN cp.Territory IS NOT NULL THEN cp.retention_goal ELSE 50000e0 END AS rg,
         CASE WHEN cp.Territory IS NOT NULL THEN cp.acquisition_goal ELSE 30000e0 END AS ag,
         CASE WHEN cp.Territory IS NOT NULL THEN cp.base_rate ELSE 0.08e0 END AS br
  FROM (SELECT Territory FROM comp_plan UNION SELECT Territory FROM call_log) t
  LEFT JOIN comp_plan cp ON cp.Territory = t.Territory
  WHERE t.Territory IS NOT NULL
), split AS (
  SELECT Rep_Name, Territory,
         CAST(coalesce(sum(Revenue) FILTER (WHERE Revenue_Type = 'Retention'), 0) AS DOUBLE) AS R,
         CAST(coalesce(sum(Revenue) FILTER (WHERE Revenue_Type = 'Acquisition'), 0) AS DOUBLE) AS A
  FROM call_log
  WHERE Date >= TIMESTAMP '2025-06-01 00:00:00' AND Date < TIMESTAMP '2025-06-16 00:00:00'
    AND Rep_Name IS NOT NULL AND Territory IS NOT NULL
  GROUP BY ALL
), mtd AS (
  SELECT s.Rep_Name, s.Territory, round_even((s.R * r.br * r.rw + s.A * r.br * r.aw) * 100e0, 0) / 100e0 AS MTD
  FROM split s JOIN rules r ON r.Territory = s.Territory
)
SELECT Rep_Name, Territory, '2025-06' AS Period, MTD AS MTD_Commission, CAST(15 AS BIGINT) AS Elapsed,
       CAST(30 AS BIGINT) AS Month_Days, round_even(MTD * 30e0 / 15e0 * 100e0, 0) / 100e0 AS Projected_Commission
FROM mtd
