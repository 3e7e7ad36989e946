-- Per campaign and day: counts per kind, spend and conversion rate.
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
)
SELECT campaign_id, dates, count(*) FILTER (WHERE custom_track = 'click') AS clicks,
  coalesce(sum(bid) FILTER (WHERE custom_track = 'click'), 0) AS spend,
  count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
  count(*) FILTER (WHERE custom_track = 'unqualified') AS unqualified,
  count(*) FILTER (WHERE custom_track = 'conversion') AS conversions,
  CASE WHEN count(*) FILTER (WHERE custom_track = 'click') > 0 THEN
    count(*) FILTER (WHERE custom_track = 'conversion') / count(*) FILTER (WHERE custom_track = 'click') END AS conversion_rate
FROM e GROUP BY campaign_id, dates
