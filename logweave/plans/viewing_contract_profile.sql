-- Per contract over the whole log: category totals, favourite, total, active days, devices.
WITH cat AS (
  SELECT _source.Contract AS contract, _source.Mac AS mac, _source.TotalDuration AS d, log_date,
    CASE WHEN _source.AppName IN ('RELAX') THEN 'GameShow'
         WHEN _source.AppName IN ('CHILD') THEN 'Kenh Thieu Nhi'
         WHEN _source.AppName IN ('VOD','FIMS_RES','BHD_RES','VOD_RES','FIMS','BHD','DANET') THEN 'Phim Bo'
         WHEN _source.AppName IN ('SPORT') THEN 'The Thao'
         WHEN _source.AppName IN ('KPLUS','DHSD','KPlus','CHANNEL') THEN 'Truyen Hinh' END AS category
  FROM view_log WHERE _source.Contract IS NOT NULL AND _source.Contract <> '0'
), p AS (
  SELECT contract,
    CAST(sum(d) FILTER (WHERE category = 'GameShow') AS BIGINT) AS game_show,
    CAST(sum(d) FILTER (WHERE category = 'Kenh Thieu Nhi') AS BIGINT) AS kenh_thieu_nhi,
    CAST(sum(d) FILTER (WHERE category = 'Phim Bo') AS BIGINT) AS phim_bo,
    CAST(sum(d) FILTER (WHERE category = 'The Thao') AS BIGINT) AS the_thao,
    CAST(sum(d) FILTER (WHERE category = 'Truyen Hinh') AS BIGINT) AS truyen_hinh,
    count(DISTINCT log_date) AS active_days, count(DISTINCT mac) AS devices
  FROM cat WHERE category IS NOT NULL GROUP BY contract
)
SELECT contract, game_show, kenh_thieu_nhi, phim_bo, the_thao, truyen_hinh,
  CASE WHEN coalesce(game_show, kenh_thieu_nhi, phim_bo, the_thao, truyen_hinh) IS NOT NULL THEN
    coalesce(game_show, 0) + coalesce(kenh_thieu_nhi, 0) + coalesce(phim_bo, 0) + coalesce(the_thao, 0)
    + coalesce(truyen_hinh, 0) END AS total_duration,
  CASE greatest(game_show, kenh_thieu_nhi, phim_bo, the_thao, truyen_hinh)
    WHEN game_show THEN 'GameShow' WHEN kenh_thieu_nhi THEN 'Kenh Thieu Nhi' WHEN phim_bo THEN 'Phim Bo'
    WHEN the_thao THEN 'The Thao' WHEN truyen_hinh THEN 'Truyen Hinh' END AS favourite,
  active_days, devices
FROM p
