-- Keyword tokens (lower-cased, 0-based positions) minus the default stop words.
WITH t AS (
  SELECT event_id, unnest(string_split(keyword, ' ')) AS tok, generate_subscripts(string_split(keyword, ' '), 1) - 1 AS position
  FROM search_log WHERE keyword IS NOT NULL
)
SELECT event_id, CAST(position AS INTEGER) AS position, lower(tok) AS token FROM t
WHERE lower(tok) NOT IN ('va', 'cua', 'la', 'thi', 'nhung', 'cac', 'the', 'of', 'and')
