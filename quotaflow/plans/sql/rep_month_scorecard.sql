-- Monthly calls, conversions, rate, revenue and commission per rep.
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
  SELECT strftime(Date, '%Y-%m') AS Period, Rep_Name, Territory,
         CAST(coalesce(sum(Revenue) FILTER (WHERE Revenue_Type = 'Retention'), 0) AS DOUBLE) AS R,
         CAST(coalesce(sum(Revenue) FILTER (WHERE Revenue_Type = 'Acquisition'), 0) AS DOUBLE) AS A
  FROM call_log WHERE Date IS NOT NULL AND Rep_Name IS NOT NULL AND Territory IS NOT NULL GROUP BY ALL
), pay AS (
  SELECT s.Period, s.Rep_Name,
         sum(CAST(round_even((s.R * r.br * r.rw + s.A * r.br * r.aw) * 100e0, 0) / 100e0 AS DECIMAL(18,2))) AS total
  FROM split s JOIN rules r ON r.Territory = s.Territory GROUP BY ALL
), act AS (
  SELECT strftime(Date, '%Y-%m') AS Period, Rep_Name, count(Outcome) AS Calls,
         count(*) FILTER (WHERE Outcome = 'Converted') AS Conversions, CAST(sum(Revenue) AS DOUBLE) AS Revenue
  FROM call_log WHERE Date IS NOT NULL AND Rep_Name IS NOT NULL GROUP BY ALL
)
SELECT act.Period, act.Rep_Name, Calls, Conversions, CASE WHEN Calls = 0 THEN 0e0 ELSE printf('%.1f', Conversions / Calls * 100e0)::DOUBLE END AS Conversion_Rate, Revenue,
       CAST(coalesce(pay.total, 0) AS DOUBLE) AS Total_Commission
FROM act LEFT JOIN pay ON pay.Period = act.Period AND pay.Rep_Name = act.Rep_Name
