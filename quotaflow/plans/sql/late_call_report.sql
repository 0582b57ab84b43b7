-- Per call day: rows, rows logged more than a day late, worst delay in hours.
SELECT CAST(Date AS DATE) AS Day, count(*) AS Rows,
       count(*) FILTER (WHERE date_diff('microsecond', Date, Logged_At) > 86400000000) AS Late_Rows,
       max(date_diff('microsecond', Date, Logged_At)) / 3600000000e0 AS Max_Delay_Hours
FROM call_log WHERE Date IS NOT NULL GROUP BY 1
