-- Calls, conversions, rate and revenue per month and campaign.
WITH b AS (
  SELECT strftime(Date, '%Y-%m') AS Period, Campaign_Type, count(Outcome) AS Calls,
         count(*) FILTER (WHERE Outcome = 'Converted') AS Conversions, CAST(sum(Revenue) AS DOUBLE) AS Revenue
  FROM call_log WHERE Date IS NOT NULL AND Campaign_Type IS NOT NULL GROUP BY 1, 2
)
SELECT Period, Campaign_Type, Calls, Conversions, CASE WHEN Calls = 0 THEN 0e0 ELSE printf('%.1f', Conversions / Calls * 100e0)::DOUBLE END AS Conversion_Rate, Revenue FROM b
