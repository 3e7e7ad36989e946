-- Every conversion with the last click on its job before it.
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(create_time,
      '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
    THEN (('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8))::BIGINT
          - 122192928000000000) // 10 END AS micros
  FROM tracking
), c AS (
  SELECT *, row_number() OVER () AS n FROM d WHERE custom_track = 'conversion' AND micros IS NOT NULL
), l AS (
  SELECT n, k.micros, k.publisher_id, k.campaign_id
  FROM c JOIN d k ON k.custom_track = 'click' AND k.job_id = c.job_id AND k.micros < c.micros
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY k.micros DESC, k.publisher_id DESC NULLS LAST, k.campaign_id DESC NULLS LAST) = 1
)
SELECT create_time, job_id, make_timestamp(c.micros) AS conversion_time, make_timestamp(l.micros) AS click_time,
  l.publisher_id, l.campaign_id, (c.micros - l.micros) / 3600000000 AS hours_to_convert
FROM c LEFT JOIN l USING (n)
