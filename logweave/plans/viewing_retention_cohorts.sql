-- Contracts by first active day, and how many are active again so many days later.
WITH days AS (
  SELECT DISTINCT _source.Contract AS contract, strptime(log_date, '%Y%m%d')::DATE AS day
  FROM view_log
  WHERE _source.Contract <> '0' AND _source.AppName IN ('RELAX', 'CHILD', 'VOD', 'FIMS_RES', 'BHD_RES', 'VOD_RES',
    'FIMS', 'BHD', 'DANET', 'SPORT', 'KPLUS', 'DHSD', 'KPlus', 'CHANNEL')
), firsts AS (
  SELECT contract, min(day) AS cohort FROM days GROUP BY contract
), sizes AS (
  SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort
)
SELECT strftime(cohort, '%Y%m%d') AS cohort_day, CAST(day - cohort AS INTEGER) AS days_after, cohort_size,
  count(*) AS active, count(*) / cohort_size AS retention
FROM days JOIN firsts USING (contract) JOIN sizes USING (cohort) GROUP BY cohort, day, cohort_size
