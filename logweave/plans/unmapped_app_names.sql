-- Viewing rows whose app name maps to no content category, per app name.
SELECT _source.AppName AS app_name, count(*) AS row_count, count(DISTINCT _source.Contract) AS contracts,
       CAST(sum(_source.TotalDuration) AS BIGINT) AS total_duration
FROM view_log
WHERE _source.AppName IS NULL OR _source.AppName NOT IN
  ('RELAX','CHILD','VOD','FIMS_RES','BHD_RES','VOD_RES','FIMS','BHD','DANET','SPORT','KPLUS','DHSD','KPlus','CHANNEL')
GROUP BY _source.AppName
