-- Accepted calls: one row per call id having a dated post (posts of one id are copies).
SELECT DISTINCT * FROM call_log WHERE Date IS NOT NULL
