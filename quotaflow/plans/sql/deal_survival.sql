-- Product-limit shares of open and won deals per campaign and age.
WITH deals AS (
  SELECT Campaign_Type, Is_Won, coalesce(Is_Won IS NOT NULL AND Close_Date < DATE '2026-01-01', false) AS closed,
         CASE WHEN Is_Won IS NOT NULL AND Close_Date < DATE '2026-01-01' THEN Close_Date ELSE DATE '2026-01-01' END
           - CAST(Created_Date AS DATE) AS Age
  FROM opportunities WHERE Is_Won IS NULL OR Close_Date IS NOT NULL
), events AS (
  SELECT e.Campaign_Type, e.Age, e.Closed, e.Won, count(*) AS At_Risk
  FROM (SELECT Campaign_Type, Age, count(*) AS Closed, count(*) FILTER (WHERE Is_Won) AS Won
        FROM deals WHERE closed AND Age >= 0 GROUP BY 1, 2) e
  JOIN deals d ON d.Campaign_Type IS NOT DISTINCT FROM e.Campaign_Type AND d.Age >= e.Age GROUP BY ALL
), open AS (
  SELECT *, product(1 - Closed / At_Risk) OVER (PARTITION BY Campaign_Type ORDER BY Age) AS Open_Share FROM events
), won AS (
  SELECT *, Won / At_Risk * coalesce(lag(Open_Share) OVER (PARTITION BY Campaign_Type ORDER BY Age), 1) AS w FROM open
)
SELECT Campaign_Type, Age, At_Risk, Closed, Won, Open_Share, sum(w) OVER (PARTITION BY Campaign_Type ORDER BY Age) AS Won_Share FROM won
