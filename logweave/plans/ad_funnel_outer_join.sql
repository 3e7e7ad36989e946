-- The funnel as four per-kind aggregates chained by full outer joins (NULL keys never match).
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
), c AS (
  SELECT dates, hours, job_id, campaign_id, group_id, publisher_id,
    CASE WHEN count(bid) > 0 THEN CAST((2 * sum(CAST(round(bid * 100) AS HUGEINT)) + count(bid)) // (2 * count(bid)) AS DOUBLE) / 100 END AS bid_set,
    sum(bid) AS spend_hour, count(*) AS clicks
  FROM e WHERE custom_track = 'click' GROUP BY ALL
), q AS (SELECT dates, hours, job_id, campaign_id, group_id, publisher_id, count(*) AS qualified_application FROM e WHERE custom_track = 'qualified' GROUP BY ALL),
u AS (SELECT dates, hours, job_id, campaign_id, group_id, publisher_id, count(*) AS disqualified_application FROM e WHERE custom_track = 'unqualified' GROUP BY ALL),
v AS (SELECT dates, hours, job_id, campaign_id, group_id, publisher_id, count(*) AS conversion FROM e WHERE custom_track = 'conversion' GROUP BY ALL)
SELECT dates, hours, job_id, campaign_id, group_id, publisher_id, bid_set, spend_hour, clicks, qualified_application, disqualified_application, conversion
FROM c FULL OUTER JOIN q USING (dates, hours, job_id, campaign_id, group_id, publisher_id) FULL OUTER JOIN u USING (dates, hours, job_id, campaign_id, group_id, publisher_id) FULL OUTER JOIN v USING (dates, hours, job_id, campaign_id, group_id, publisher_id)
