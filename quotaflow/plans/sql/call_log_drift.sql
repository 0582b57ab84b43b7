-- Per month and column of the log: nulls, new values and the distance from the month before.
WITH vals AS (
  SELECT strftime(Date, '%Y-%m') AS Period, v.c AS "Column", v.x AS Value, count(*) AS n
  FROM (SELECT Date, unnest([{'c': 'Rep_Name', 'x': Rep_Name}, {'c': 'Territory', 'x': Territory}, {'c': 'Campaign_Type', 'x': Campaign_Type},
                             {'c': 'Outcome', 'x': Outcome}, {'c': 'Revenue_Type', 'x': Revenue_Type}]) AS v FROM call_log WHERE Date IS NOT NULL)
  GROUP BY ALL
), months AS (
  SELECT Period, "Column", sum(n) AS total, lag(Period) OVER (PARTITION BY "Column" ORDER BY Period) AS before FROM vals GROUP BY 1, 2
), firsts AS (
  SELECT "Column", Value, min(Period) AS born FROM vals WHERE Value IS NOT NULL GROUP BY 1, 2
), shift AS (
  SELECT m.Period, m."Column", sum(abs(coalesce(a.n, 0) / m.total - coalesce(b.n, 0) / p.total)) / 2 AS Shift
  FROM months m JOIN months p ON p.Period = m.before AND p."Column" = m."Column"
  JOIN (SELECT DISTINCT "Column", Value FROM vals) v ON v."Column" = m."Column"
  LEFT JOIN vals a ON a.Period = m.Period AND a."Column" = m."Column" AND a.Value IS NOT DISTINCT FROM v.Value
  LEFT JOIN vals b ON b.Period = m.before AND b."Column" = m."Column" AND b.Value IS NOT DISTINCT FROM v.Value
  GROUP BY 1, 2
)
SELECT m.Period, m."Column", CAST(m.total AS BIGINT) AS Rows, coalesce(sum(v.n) FILTER (WHERE v.Value IS NULL), 0) / m.total AS Null_Share,
       CASE WHEN m.before IS NOT NULL THEN count(*) FILTER (WHERE f.born = m.Period) END AS New_Values,
       CASE WHEN m.before IS NOT NULL THEN coalesce(sum(v.n) FILTER (WHERE f.born = m.Period), 0) END AS New_Value_Rows, any_value(s.Shift) AS Shift
FROM months m JOIN vals v ON v.Period = m.Period AND v."Column" = m."Column"
LEFT JOIN firsts f ON f."Column" = v."Column" AND f.Value = v.Value
LEFT JOIN shift s ON s.Period = m.Period AND s."Column" = m."Column"
GROUP BY m.Period, m."Column", m.total, m.before
