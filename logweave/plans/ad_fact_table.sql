-- The hourly funnel in the warehouse fact layout with the job's company.
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(create_time,
      '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
    THEN (('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8))::BIGINT
          - 122192928000000000) // 10 END AS micros
  FROM tracking
), e AS (
  SELECT *, make_timestamp(micros) AS event_time, CAST(make_timestamp(micros) AS DATE) AS dates,
         CAST(hour(make_timestamp(micros)) AS INTEGER) AS hours
  FROM d WHERE micros IS NOT NULL AND custom_track IN ('click', 'qualified', 'unqualified', 'conversion')
), f AS (
SELECT dates, hours, job_id, campaign_id, group_id, publisher_id,
  CASE WHEN count(CASE WHEN custom_track = 'click' THEN bid END) > 0 THEN
    CAST((2 * sum(CASE WHEN custom_track = 'click' THEN CAST(round(bid * 100) AS HUGEINT) END)
          + count(CASE WHEN custom_track = 'click' THEN bid END))
         // (2 * count(CASE WHEN custom_track = 'click' THEN bid END)) AS DOUBLE) / 100 END AS bid_set,
  sum(CASE WHEN custom_track = 'click' THEN bid END) AS spend_hour,
  CAST(sum(CASE WHEN custom_track = 'click' THEN 1 END) AS BIGINT) AS clicks,
  CAST(sum(CASE WHEN custom_track = 'qualified' THEN 1 END) AS BIGINT) AS qualified_application,
  CAST(sum(CASE WHEN custom_track = 'unqualified' THEN 1 END) AS BIGINT) AS disqualified_application,
  CAST(sum(CASE WHEN custom_track = 'conversion' THEN 1 END) AS BIGINT) AS conversion
FROM e GROUP BY dates, hours, job_id, campaign_id, group_id, publisher_id
)
SELECT f.job_id, dates, hours, disqualified_application, qualified_application, conversion, j.company_id,
  f.group_id, f.campaign_id, publisher_id, bid_set, clicks, CAST(NULL AS INTEGER) AS impressions, spend_hour,
  'Cassandra' AS sources
FROM f LEFT JOIN jobs j ON j.id = f.job_id
