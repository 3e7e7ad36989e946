-- Tracking rows with the first failed check: bad_uuid, repeat, unknown_kind, unknown_job.
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY create_time, bid, campaign_id, custom_track, group_id, job_id,
                                            publisher_id, ts, dl, ua) AS copy
  FROM tracking
), r AS (
  SELECT create_time, custom_track, job_id,
    CASE WHEN NOT coalesce(regexp_full_match(create_time,
                  '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) THEN 'bad_uuid'
         WHEN copy > 1 THEN 'repeat'
         WHEN custom_track IS NULL OR custom_track NOT IN ('click', 'qualified', 'unqualified', 'conversion', 'alive')
           THEN 'unknown_kind'
         WHEN job_id IS NULL OR job_id NOT IN (SELECT id FROM jobs WHERE id IS NOT NULL) THEN 'unknown_job' END AS reason
  FROM d
)
SELECT *, reason IS NULL AS accepted FROM r
