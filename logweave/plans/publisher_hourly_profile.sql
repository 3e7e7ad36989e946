-- Per publisher and hour of day: clicks, conversions and share of the publisher's clicks.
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
), a AS (
  SELECT publisher_id, hours, count(*) FILTER (WHERE custom_track = 'click') AS clicks,
    count(*) FILTER (WHERE custom_track = 'conversion') AS conversions
  FROM e GROUP BY ALL
)
SELECT publisher_id, hours, clicks, conversions,
  CASE WHEN sum(clicks) OVER (PARTITION BY publisher_id) > 0 THEN clicks / sum(clicks) OVER (PARTITION BY publisher_id) END AS share_of_clicks
FROM a
