-- Each asset's last known price at every 1,000 seconds between its first and last tick.
WITH t AS (
  SELECT DISTINCT snapshot_id, name, epoch_us(fetched_at) AS micros,
    CAST(nullif(regexp_extract(body, '"close":"([0-9]+(\.[0-9]+)?)"', 1), '') AS DOUBLE) AS price
  FROM price_snapshot
), p AS (
  SELECT name, unnest(range((min(micros) + 999999999) // 1000000000, max(micros) // 1000000000 + 1)) * 1000000000 AS point
  FROM t WHERE price IS NOT NULL GROUP BY name
), l AS (
  SELECT p.name, point, arg_max(t.price, (t.micros, t.snapshot_id)) AS price, max(t.micros) AS micros
  FROM p JOIN t ON t.name = p.name AND t.micros <= point WHERE t.price IS NOT NULL GROUP BY ALL
)
SELECT name, make_timestamp(point) AS point_time, price, (point - micros) / 1000000 AS age_seconds,
  point - micros >= 1000000000 AS filled
FROM l
