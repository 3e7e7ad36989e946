-- One price tick per snapshot.
SELECT snapshot_id, name, strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS time,
  CAST(nullif(regexp_extract(body, '"close":"([0-9]+(\.[0-9]+)?)"', 1), '') AS DOUBLE) AS price
FROM price_snapshot
