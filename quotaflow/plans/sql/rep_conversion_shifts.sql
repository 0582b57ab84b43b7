-- The week that divides each rep's calls into the two periods that differ most in conversion rate.
WITH weekly AS (
  SELECT Rep_Name, CAST(date_trunc('week', Date) AS DATE) AS Week, count(*) AS n, count(*) FILTER (WHERE Outcome = 'Converted') AS c
  FROM (SELECT DISTINCT Call_ID, Rep_Name, Date, Outcome FROM call_log
        WHERE Date IS NOT NULL AND Rep_Name IS NOT NULL AND Outcome IS NOT NULL) GROUP BY 1, 2
), split AS (
  SELECT a.Rep_Name, a.Week, sum(b.n) FILTER (WHERE b.Week < a.Week) AS n1, coalesce(sum(b.c) FILTER (WHERE b.Week < a.Week), 0) AS c1,
         sum(b.n) FILTER (WHERE b.Week >= a.Week) AS n2, sum(b.c) FILTER (WHERE b.Week >= a.Week) AS c2
  FROM weekly a JOIN weekly b USING (Rep_Name) GROUP BY 1, 2
), terms AS (
  SELECT *, [[c1, n1], [n1 - c1, n1], [c2, n2], [n2 - c2, n2]] AS parts, [[c1 + c2, n1 + n2], [n1 + n2 - c1 - c2, n1 + n2]] AS whole
  FROM split WHERE n1 IS NOT NULL
), gains AS (
  SELECT *, 2 * (list_sum([CASE WHEN p[1] > 0 THEN p[1] * ln(p[1] / p[2]) ELSE 0 END FOR p IN parts])
               - list_sum([CASE WHEN p[1] > 0 THEN p[1] * ln(p[1] / p[2]) ELSE 0 END FOR p IN whole])) AS Gain FROM terms
)
SELECT Rep_Name, Week, CAST(n1 AS BIGINT) AS Calls_Before, c1 / n1 AS Rate_Before, CAST(n2 AS BIGINT) AS Calls_After,
       c2 / n2 AS Rate_After, Gain, Gain >= 12 AS Shifted
FROM (SELECT *, max(Gain) OVER (PARTITION BY Rep_Name) AS most FROM gains) WHERE Gain > most - 1e-9
QUALIFY row_number() OVER (PARTITION BY Rep_Name ORDER BY Week) = 1
