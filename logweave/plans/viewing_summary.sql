-- Per contract and day: category durations, top category, active days over the table.
WITH rows AS (
  SELECT _source.Contract AS contract, _source.TotalDuration AS d, _source.AppName AS app, log_date
  FROM view_log
  WHERE _source.Contract IS NOT NULL AND _source.Contract <> '0'
), cat AS (
  SELECT contract, log_date, d,
    CASE WHEN app IN ('RELAX') THEN 'GameShow'
         WHEN app IN ('CHILD') THEN 'Kenh Thieu Nhi'
         WHEN app IN ('VOD','FIMS_RES','BHD_RES','VOD_RES','FIMS','BHD','DANET') THEN 'Phim Bo'
         WHEN app IN ('SPORT') THEN 'The Thao'
         WHEN app IN ('KPLUS','DHSD','KPlus','CHANNEL') THEN 'Truyen Hinh' END AS category
  FROM rows
), daily AS (
  SELECT contract, log_date AS date,
    CAST(sum(d) FILTER (WHERE category = 'GameShow') AS BIGINT) AS game_show,
    CAST(sum(d) FILTER (WHERE category = 'Kenh Thieu Nhi') AS BIGINT) AS kenh_thieu_nhi,
    CAST(sum(d) FILTER (WHERE category = 'Phim Bo') AS BIGINT) AS phim_bo,
    CAST(sum(d) FILTER (WHERE category = 'The Thao') AS BIGINT) AS the_thao,
    CAST(sum(d) FILTER (WHERE category = 'Truyen Hinh') AS BIGINT) AS truyen_hinh
  FROM cat WHERE category IS NOT NULL
  GROUP BY contract, log_date
)
SELECT contract, date, game_show, kenh_thieu_nhi, phim_bo, the_thao, truyen_hinh,
  CASE greatest(game_show, kenh_thieu_nhi, phim_bo, the_thao, truyen_hinh)
    WHEN game_show THEN 'GameShow' WHEN kenh_thieu_nhi THEN 'Kenh Thieu Nhi' WHEN phim_bo THEN 'Phim Bo'
    WHEN the_thao THEN 'The Thao' WHEN truyen_hinh THEN 'Truyen Hinh' END AS most_watch,
  count(*) OVER (PARTITION BY contract) AS active_days
FROM daily
