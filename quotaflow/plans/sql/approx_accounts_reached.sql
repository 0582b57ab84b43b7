-- Calls and distinct accounts called per month and rep.
SELECT strftime(Date, '%Y-%m') AS Period, Rep_Name, count(*) AS Calls, count(DISTINCT Account_ID) AS Accounts
FROM call_log WHERE Date IS NOT NULL AND Rep_Name IS NOT NULL AND Account_ID IS NOT NULL GROUP BY 1, 2
