-- What erasing the test accounts removes from the search log and the label lists.
WITH ids AS (
    SELECT user_id, trim(user_id, ' ') AS id, ltrim(trim(user_id, ' '), '0') AS bare FROM test_account
), searches AS (
    SELECT trim(user_id, ' ') AS id, ltrim(trim(user_id, ' '), '0') AS bare, log_day FROM search_log
), labels AS (
    SELECT trim(user_id, ' ') AS id FROM user_label
)
SELECT user_id,
       (SELECT count(*) FROM searches s WHERE s.id = ids.id) AS search_rows,
       (SELECT count(*) FROM labels l WHERE l.id = ids.id) AS label_rows,
       (SELECT count(DISTINCT log_day) FROM searches s WHERE s.id = ids.id) AS days,
       (SELECT count(*) FROM searches s WHERE s.bare = ids.bare AND s.id NOT IN (SELECT id FROM ids)) AS unclear_rows
FROM ids
