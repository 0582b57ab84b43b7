-- Lead count, mean priority score and largest rank of the prospect ranking.
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(Last_Contact, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_strptime(regexp_replace(Last_Contact, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS lc,
         CASE WHEN isnan(Total_Interactions) THEN NULL ELSE Total_Interactions END AS ti,
         CASE WHEN isnan(Company_Size) THEN NULL ELSE Company_Size END AS cs,
         CASE WHEN isnan(Revenue_Potential) THEN NULL ELSE Revenue_Potential END AS rp,
         CASE WHEN isnan(Historical_Conversion_Rate) THEN NULL ELSE Historical_Conversion_Rate END AS hcr
  FROM prospects
), e AS (
  SELECT *, floor(date_diff('microsecond', lc, TIMESTAMP '2026-01-01 00:00:00') / 86400000000e0) AS days FROM p
), s AS (
  SELECT *,
    CASE WHEN lc IS NULL THEN 0e0
         ELSE printf('%.2f', least(10e0, greatest(0e0, 10e0 - days / 5e0) * 0.5e0
                                         + coalesce(least(10e0, ti / 2e0), 10e0) * 0.3e0 + 0.5e0 * 0e0))::DOUBLE
    END AS E,
    printf('%.2f', coalesce(least(10e0, cs / 100e0), 10e0) * 0.40e0
                   + coalesce(least(10e0, rp / 10000e0), 10e0) * 0.35e0
                   + coalesce(least(10e0, hcr * 10e0), 10e0) * 0.25e0)::DOUBLE AS L,
    least(10e0, CASE Campaign_Type WHEN 'Subscription Winback' THEN 8e0 WHEN 'Expired with Payment' THEN 7e0
                                   WHEN 'Acquisition Winback' THEN 6e0 ELSE 5e0 END
                + CASE WHEN rp > 5000e0 THEN 1e0 ELSE 0e0 END) AS F
  FROM e
), c AS (
  SELECT *, round_even((E * 0.40e0 + L * 0.35e0 + F * 0.25e0) * 100e0, 0) / 100e0 AS P FROM s
), r AS (
  SELECT *, dense_rank() OVER (ORDER BY P DESC) AS Priority_Rank,
    CASE WHEN E >= 7 AND L >= 7 THEN 'Schedule demo / close call'
         WHEN E >= 5 AND coalesce(days, 999) <= 14 THEN 'Follow-up call — warm lead'
         WHEN L >= 7 AND E < 5 THEN 'Re-engage: personalized email + value prop'
         WHEN coalesce(days, 999) > 30 THEN 'Winback sequence — email drip'
         ELSE 'Standard outreach call' END AS Next_Action
  FROM c
)
SELECT count(*) AS Leads, avg(P) AS Avg_Priority_Score, max(Priority_Rank) AS Max_Rank FROM r
