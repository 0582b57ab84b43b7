-- Statements with calls logged after their month closed, as paid at the close and as they are now.
WITH log AS (
  SELECT *, strftime(Date, '%Y-%m') AS Period,
         Logged_At >= date_trunc('month', Date) + INTERVAL 1 MONTH AS late
  FROM call_log WHERE Date IS NOT NULL AND Rep_Name IS NOT NULL AND Territory IS NOT NULL
), split AS (
  SELECT Period, Rep_Name, Territory, count(*) FILTER (WHERE late) AS Late_Rows,
         CAST(coalesce(sum(Revenue) FILTER (WHERE Revenue_Type = 'Retention'), 0) AS DOUBLE) AS fr,
         CAST(coalesce(sum(Revenue) FILTER (WHERE Revenue_Type = 'Acquisition'), 0) AS DOUBLE) AS fa,
         CAST(coalesce(sum(Revenue) FILTER (WHERE Revenue_Type = 'Retention' AND NOT late), 0) AS DOUBLE) AS pr,
         CAST(coalesce(sum(Revenue) FILTER (WHERE Revenue_Type = 'Acquisition' AND NOT late), 0) AS DOUBLE) AS pa
  FROM log GROUP BY ALL HAVING count(*) FILTER (WHERE late) > 0
), pay AS (
  SELECT s.*, coalesce(c.base_rate, 0.08e0) AS b, coalesce(c.retention_weight, 0.6e0) AS r,
         coalesce(c.acquisition_weight, 0.4e0) AS a
  FROM split s LEFT JOIN comp_plan c ON c.Territory = s.Territory
), paid AS (
  SELECT Period, Rep_Name, Territory, Late_Rows,
         round_even((pr * b * r + pa * b * a) * 100e0, 0) / 100e0 AS Paid_Commission,
         round_even((fr * b * r + fa * b * a) * 100e0, 0) / 100e0 AS Final_Commission
  FROM pay
)
SELECT *, CAST(CAST(Final_Commission AS DECIMAL(18,2)) - CAST(Paid_Commission AS DECIMAL(18,2)) AS DOUBLE) AS Adjustment
FROM paid
