-- Monthly calls, conversions, rate and revenue with the change in calls against the month before.
WITH m AS (
  SELECT strftime(Date, '%Y-%m') AS Period, count(Outcome) AS Calls,
         count(*) FILTER (WHERE Outcome = 'Converted') AS Conversions,
         CAST(sum(Revenue) AS DOUBLE) AS Revenue
  FROM call_log WHERE Date IS NOT NULL GROUP BY 1
)
SELECT m.Period, m.Calls, m.Conversions, CASE WHEN m.Calls <> 0 THEN round_even(m.Conversions / m.Calls * 100e0 * 10e0, 0) / 10e0 END AS Conversion_Rate, m.Revenue,
       CASE WHEN p.Calls IS NOT NULL AND p.Calls <> 0
            THEN round_even((m.Calls - p.Calls) / p.Calls * 100e0 * 10e0, 0) / 10e0 END AS Calls_Change_Pct
FROM m LEFT JOIN m p ON strftime(CAST(p.Period || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') = m.Period
