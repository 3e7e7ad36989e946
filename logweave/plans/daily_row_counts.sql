-- Rows, distinct ids and repeats per source and log day.
SELECT 'view_log' AS source, log_date AS day, count(*) AS row_count, count(DISTINCT _id) AS distinct_ids,
       count(*) - count(DISTINCT _id) AS repeated
FROM view_log GROUP BY log_date
UNION ALL
SELECT 'search_log', log_day, count(*), count(DISTINCT event_id), count(*) - count(DISTINCT event_id)
FROM search_log GROUP BY log_day
