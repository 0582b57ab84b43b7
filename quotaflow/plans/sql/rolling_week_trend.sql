-- Every day from the first to the last logged day: day calls and trailing seven-day totals.
WITH daily AS (
  SELECT CAST(Date AS DATE) AS Day, count(Outcome) AS c, count(*) FILTER (WHERE Outcome = 'Converted') AS v
  FROM call_log WHERE Date IS NOT NULL GROUP BY 1
), grid AS (
  SELECT CAST(unnest(generate_series((SELECT min(Day) FROM daily), (SELECT max(Day) FROM daily), INTERVAL 1 DAY))
         AS DATE) AS Day
), w AS (
  SELECT g.Day, coalesce(sum(d.c), 0) AS wc, coalesce(sum(d.v), 0) AS wv
  FROM grid g LEFT JOIN daily d ON d.Day BETWEEN g.Day - INTERVAL 6 DAY AND g.Day GROUP BY g.Day
)
SELECT w.Day, coalesce(d.c, 0) AS Day_Calls, CAST(wc AS BIGINT) AS Week_Calls, CAST(wv AS BIGINT) AS Week_Conversions,
       CASE WHEN wc <> 0 THEN round_even(wv / wc * 100e0 * 10e0, 0) / 10e0 END AS Week_Conversion_Rate
FROM w LEFT JOIN daily d ON d.Day = w.Day
