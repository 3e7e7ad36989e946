-- Earliest event of each type (created_at as time, then id length, then id).
WITH b AS (
  SELECT type, arg_min({'id': id, 'created_at': created_at, 'login': actor.login},
                       (CAST(created_at AS TIMESTAMPTZ), length(id), id)) AS e
  FROM activity_event GROUP BY type
)
SELECT type, e.id AS id, e.created_at AS created_at, e.login AS login FROM b
