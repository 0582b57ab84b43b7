-- Pay rule of every territory named by the plan or the log; fallback rule where the plan has none.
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
)
SELECT Territory, rw AS retention_weight, aw AS acquisition_weight, rg AS retention_goal,
       ag AS acquisition_goal, br AS base_rate, Has_Rule
FROM rules
