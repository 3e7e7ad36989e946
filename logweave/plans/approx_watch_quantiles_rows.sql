-- Exact number of watch-time values per category (the approximate quantiles are checked
-- by rank in the tests).
SELECT category, count(*) AS rows FROM (
  SELECT CASE WHEN _source.AppName IN ('RELAX') THEN 'GameShow'
         WHEN _source.AppName IN ('CHILD') THEN 'Kenh Thieu Nhi'
         WHEN _source.AppName IN ('VOD','FIMS_RES','BHD_RES','VOD_RES','FIMS','BHD','DANET') THEN 'Phim Bo'
         WHEN _source.AppName IN ('SPORT') THEN 'The Thao'
         WHEN _source.AppName IN ('KPLUS','DHSD','KPlus','CHANNEL') THEN 'Truyen Hinh' END AS category
  FROM view_log
  WHERE _source.Contract IS NOT NULL AND _source.Contract <> '0' AND _source.TotalDuration IS NOT NULL)
WHERE category IS NOT NULL GROUP BY category
