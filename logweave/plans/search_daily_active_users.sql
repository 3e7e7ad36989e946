-- Per day: distinct users, searches and keywords, test accounts excluded.
SELECT log_day, count(DISTINCT user_id) AS users, count(*) AS searches, count(DISTINCT keyword) AS keywords
FROM search_log
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM test_account WHERE user_id IS NOT NULL)
GROUP BY log_day
