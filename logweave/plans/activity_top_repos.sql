-- The ten repositories with most events.
WITH r AS (
  SELECT repo.id AS repo_id, min(repo.name) AS repo_name, count(*) AS events, count(DISTINCT actor.id) AS actors
  FROM activity_event GROUP BY repo.id
)
SELECT CAST(row_number() OVER (ORDER BY events DESC, repo_id) AS INTEGER) AS rank, * FROM r
ORDER BY events DESC, repo_id LIMIT 10
