-- Per job: first click, application and conversion, with clicks and spend before the application.
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(create_time,
      '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
    THEN (('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8))::BIGINT
          - 122192928000000000) // 10 END AS micros
  FROM tracking
), f AS (
  SELECT job_id, min(micros) FILTER (WHERE custom_track = 'click') AS c,
    min(micros) FILTER (WHERE custom_track = 'qualified') AS q,
    min(micros) FILTER (WHERE custom_track = 'conversion') AS v
  FROM d GROUP BY job_id
), b AS (
  SELECT job_id, count(*) AS clicks, coalesce(sum(bid), 0) AS spend
  FROM d JOIN f USING (job_id) WHERE custom_track = 'click' AND micros < q GROUP BY job_id
)
SELECT id AS job_id, company_id, make_timestamp(c) AS first_click, make_timestamp(q) AS first_qualified,
  make_timestamp(v) AS first_conversion, (q - c) / 3600000000 AS hours_to_qualified,
  CASE WHEN q IS NOT NULL THEN coalesce(clicks, 0) END AS clicks_to_qualified,
  CASE WHEN q IS NOT NULL THEN coalesce(spend, 0) END AS spend_to_qualified
FROM jobs LEFT JOIN f ON id = f.job_id LEFT JOIN b ON id = b.job_id
