-- One label per period and user id: lowest priority, then smallest label.
SELECT period, user_id, arg_min(label, (priority, label)) AS label, count(DISTINCT label) AS candidates
FROM user_label GROUP BY period, user_id
