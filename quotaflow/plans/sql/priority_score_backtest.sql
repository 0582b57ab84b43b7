-- Accounts per tier at the start of each month, and how many were called and converted in that month.
WITH months AS (
  SELECT DISTINCT CAST(date_trunc('month', Date) AS DATE) AS As_Of FROM call_log WHERE Date IS NOT NULL
), a AS (
  SELECT * FROM accounts WHERE Account_ID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Account_ID ORDER BY Export_Seq) = 1
), acts AS (
  SELECT *, regexp_replace(Activity_Date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS t
  FROM activities
), dated AS (
  SELECT *, CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                 THEN try_strptime(t, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS d FROM acts
), known AS (
  SELECT As_Of, Account_ID, count(Activity_ID) AS n, max(d) AS last_contact,
         CAST(bool_or(coalesce(Activity_Type = 'Call', false)) AS INT) + CAST(bool_or(coalesce(Activity_Type = 'Email', false)) AS INT)
         + CAST(bool_or(coalesce(Activity_Type = 'Meeting', false)) AS INT) AS kinds
  FROM months JOIN dated ON d < As_Of GROUP BY 1, 2
), calls AS (
  SELECT CAST(date_trunc('month', Date) AS DATE) AS As_Of, Account_ID, bool_or(coalesce(Outcome = 'Converted', false)) AS won
  FROM call_log WHERE Date IS NOT NULL GROUP BY 1, 2
), inputs AS (
  SELECT m.As_Of, z.Blank_As_Zero, a.Account_ID, a.Campaign_Type, calls.won, k.last_contact, coalesce(k.n, 0) AS n,
         coalesce(k.kinds, 0) AS kinds,
         trunc(coalesce(CASE WHEN isnan(Company_Size) THEN NULL ELSE Company_Size END, 0e0)) AS size,
         trunc(coalesce(CASE WHEN isnan(Revenue_Potential) THEN NULL ELSE Revenue_Potential END, 0e0)) AS revenue,
         coalesce(CASE WHEN isnan(Historical_Conversion_Rate) THEN NULL ELSE Historical_Conversion_Rate END,
                  CASE WHEN z.Blank_As_Zero THEN 0e0 ELSE 1e0 END) AS rate,
         floor(date_diff('microsecond', k.last_contact, CAST(m.As_Of AS TIMESTAMP)) / 86400000000e0) AS days
  FROM a CROSS JOIN months m CROSS JOIN (VALUES (false), (true)) z(Blank_As_Zero)
  LEFT JOIN known k ON k.As_Of = m.As_Of AND k.Account_ID = a.Account_ID
  LEFT JOIN calls ON calls.As_Of = m.As_Of AND calls.Account_ID = a.Account_ID
), parts AS (
  SELECT *,
    CASE WHEN last_contact IS NULL THEN 0e0
         ELSE printf('%.2f', least(10e0, greatest(0e0, 10e0 - days / 5e0) * 0.5e0 + least(10e0, n / 2e0) * 0.3e0 + 0.5e0 * kinds))::DOUBLE
    END AS e,
    printf('%.2f', least(10e0, size / 100e0) * 0.40e0 + least(10e0, revenue / 10000e0) * 0.35e0 + least(10e0, rate * 10e0) * 0.25e0)::DOUBLE AS l,
    least(10e0, CASE Campaign_Type WHEN 'Subscription Winback' THEN 8e0 WHEN 'Expired with Payment' THEN 7e0
                                   WHEN 'Acquisition Winback' THEN 6e0 ELSE 5e0 END
                + CASE WHEN revenue > 5000 THEN 1e0 ELSE 0e0 END) AS f
  FROM inputs
), scored AS (SELECT *, round_even((e * 0.40e0 + l * 0.35e0 + f * 0.25e0) * 100e0, 0) / 100e0 AS p FROM parts)
SELECT As_Of, Blank_As_Zero, CASE WHEN p >= 7 THEN 1 WHEN p >= 4.5 THEN 2 ELSE 3 END AS Tier,
       count(*) AS Accounts, count(won) AS Called, count(*) FILTER (WHERE won) AS Converted,
       count(*) FILTER (WHERE won) / nullif(count(won), 0) AS Conversion_Rate
FROM scored GROUP BY 1, 2, 3
