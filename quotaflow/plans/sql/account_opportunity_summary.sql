-- Per exported account: open, won and lost opportunities and amounts.
WITH a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Account_ID ORDER BY Export_Seq) AS rn FROM accounts)
  WHERE rn = 1 AND Account_ID IS NOT NULL
), o AS (
  SELECT Account_ID,
         count(*) FILTER (WHERE Stage NOT IN ('Closed Won', 'Closed Lost')) AS Open,
         count(*) FILTER (WHERE Stage = 'Closed Won') AS Won,
         count(*) FILTER (WHERE Stage = 'Closed Lost') AS Lost,
         sum(Amount) FILTER (WHERE Stage NOT IN ('Closed Won', 'Closed Lost')) AS open_amt,
         sum(Amount) FILTER (WHERE Stage = 'Closed Won') AS won_amt,
         sum(CAST(Amount AS DOUBLE) * Probability / 100e0)
           FILTER (WHERE Stage NOT IN ('Closed Won', 'Closed Lost') AND Amount IS NOT NULL AND Probability IS NOT NULL)
           AS weighted,
         max(Close_Date) FILTER (WHERE Stage IN ('Closed Won', 'Closed Lost')) AS last_close
  FROM opportunities WHERE Account_ID IS NOT NULL GROUP BY Account_ID
)
SELECT a.Account_ID, a.Account_Name, coalesce(o.Open, 0) AS Open, coalesce(o.Won, 0) AS Won,
       coalesce(o.Lost, 0) AS Lost, CAST(coalesce(o.open_amt, 0) AS DOUBLE) AS Open_Amount,
       CAST(coalesce(o.won_amt, 0) AS DOUBLE) AS Won_Amount, o.weighted AS Weighted_Open_Amount,
       o.last_close AS Last_Close_Date
FROM a LEFT JOIN o ON a.Account_ID = o.Account_ID
