-- Tracking job ids missing from the job dimension.
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(create_time,
      '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
    THEN (('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8))::BIGINT
          - 122192928000000000) // 10 END AS micros
  FROM tracking
)
SELECT job_id, count(*) AS rows, min(make_timestamp(micros)) AS first_time, max(make_timestamp(micros)) AS last_time
FROM d WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM jobs WHERE id IS NOT NULL)
GROUP BY job_id
