-- Closed deals, wins, win rate and mean days to close of won deals per rep.
SELECT Rep_Name, count(*) AS Closed, count(*) FILTER (WHERE Stage = 'Closed Won') AS Won,
       count(*) FILTER (WHERE Stage = 'Closed Won') / count(*) AS Win_Rate,
       avg(date_diff('day', CAST(Created_Date AS DATE), Close_Date))
         FILTER (WHERE Stage = 'Closed Won' AND Close_Date IS NOT NULL) AS Avg_Days_To_Close
FROM opportunities WHERE Rep_Name IS NOT NULL AND Stage IN ('Closed Won', 'Closed Lost') GROUP BY Rep_Name
