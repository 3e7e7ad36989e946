-- Per day and content category: watch time, rows and distinct contracts.
WITH cat AS (
  SELECT _source.Contract AS contract, _source.TotalDuration AS d, log_date,
    CASE WHEN _source.AppName IN ('RELAX') THEN 'GameShow'
         WHEN _source.AppName IN ('CHILD') THEN 'Kenh Thieu Nhi'
         WHEN _source.AppName IN ('VOD','FIMS_RES','BHD_RES','VOD_RES','FIMS','BHD','DANET') THEN 'Phim Bo'
         WHEN _source.AppName IN ('SPORT') THEN 'The Thao'
         WHEN _source.AppName IN ('KPLUS','DHSD','KPlus','CHANNEL') THEN 'Truyen Hinh' END AS category
  FROM view_log WHERE _source.Contract IS NOT NULL AND _source.Contract <> '0'
)
SELECT log_date, category, CAST(sum(d) AS BIGINT) AS total_duration, count(*) AS row_count,
       count(DISTINCT contract) AS contracts
FROM cat WHERE category IS NOT NULL GROUP BY log_date, category
