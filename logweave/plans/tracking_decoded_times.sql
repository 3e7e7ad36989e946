-- Each tracking row with its decoded UTC event time.
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(create_time,
      '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
    THEN (('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8))::BIGINT
          - 122192928000000000) // 10 END AS micros
  FROM tracking
)
SELECT create_time, make_timestamp(micros) AS event_time, strftime(make_timestamp(micros), '%Y-%m-%d %H:%M:%S') AS event_text,
  job_id, custom_track, bid, campaign_id, group_id, publisher_id
FROM d
