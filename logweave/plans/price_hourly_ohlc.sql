-- Hourly open, high, low, close per asset from distinct priced snapshots.
WITH t AS (
  SELECT DISTINCT snapshot_id, name, fetched_at,
    CAST(nullif(regexp_extract(body, '"close":"([0-9]+(\.[0-9]+)?)"', 1), '') AS DOUBLE) AS price
  FROM price_snapshot
)
SELECT name, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS window_start,
  arg_min(price, (fetched_at, snapshot_id)) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (fetched_at, snapshot_id)) AS close, count(DISTINCT snapshot_id) AS ticks
FROM t WHERE price IS NOT NULL GROUP BY ALL
