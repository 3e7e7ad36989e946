-- Per event hour: rows that landed after rows of later hours, and how far they were behind.
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(create_time,
      '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
    THEN (('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8))::BIGINT
          - 122192928000000000) // 10 END AS micros
  FROM tracking_landing
), s AS (
  SELECT micros, micros // 3600000000 AS hour, max(micros) OVER (ORDER BY epoch_us(landed_at)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM d WHERE micros IS NOT NULL
)
SELECT make_timestamp(hour * 3600000000) AS event_hour, count(*) AS row_count,
  count(*) FILTER (WHERE seen // 3600000000 > hour) AS late_rows,
  max(seen - micros) FILTER (WHERE seen // 3600000000 > hour) / 1000000 AS max_behind_seconds
FROM s GROUP BY hour
