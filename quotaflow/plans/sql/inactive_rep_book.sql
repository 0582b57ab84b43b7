-- Prospects and deduplicated accounts owned by inactive roster reps, zeros included.
WITH a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Account_ID ORDER BY Export_Seq) AS rn FROM accounts)
  WHERE rn = 1
), books AS (
  SELECT 'prospects' AS dataset, Rep_Name, count(*) AS n,
         sum(CASE WHEN isnan(Revenue_Potential) THEN NULL ELSE Revenue_Potential END) AS rev
  FROM prospects GROUP BY Rep_Name
  UNION ALL
  SELECT 'accounts', Rep_Name, count(*), sum(CASE WHEN isnan(Revenue_Potential) THEN NULL ELSE Revenue_Potential END)
  FROM a GROUP BY Rep_Name
), reps AS (
  SELECT d.dataset, r.Rep_Name, r.Territory
  FROM sales_reps r, (VALUES ('prospects'), ('accounts')) d(dataset) WHERE NOT r.Active
)
SELECT reps.dataset, reps.Rep_Name, reps.Territory, coalesce(b.n, 0) AS Rows,
       coalesce(b.rev, 0e0) AS Revenue_Potential
FROM reps LEFT JOIN books b ON b.dataset = reps.dataset AND b.Rep_Name = reps.Rep_Name
