-- Each asset's most recent priced tick.
WITH t AS (
  SELECT snapshot_id, name, fetched_at,
    CAST(nullif(regexp_extract(body, '"close":"([0-9]+(\.[0-9]+)?)"', 1), '') AS DOUBLE) AS price
  FROM price_snapshot
)
SELECT name, arg_max(snapshot_id, (fetched_at, snapshot_id)) AS snapshot_id,
  max(fetched_at) AS fetched_at, arg_max(price, (fetched_at, snapshot_id)) AS price
FROM t WHERE price IS NOT NULL GROUP BY name
