-- Flat projection of the nested activity events.
SELECT id, type, actor.login AS login, repo.name AS repo_name, payload.issue.title AS title,
       payload.issue.state AS state, payload.issue.created_at AS issue_created_at, actor.id AS actor_id
FROM activity_event
