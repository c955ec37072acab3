-- Departures per plan date, service, direction, day type and half hour,
-- non-commercial services included, repeated departures each counted.
WITH dep AS (
    SELECT CAST(try_strptime(regexp_extract(source_file, '([0-9]{8})\.[A-Za-z]+$', 1), '%d%m%Y') AS DATE) AS plan_date,
           service,
           CASE direction WHEN 'Ida' THEN 1 WHEN 'Ret' THEN 2 END AS direction,
           CASE day_type WHEN 'Laboral' THEN 1 WHEN 'Sábado' THEN 2 WHEN 'Domingo' THEN 3 END AS day_type,
           CAST(split_part(trim(start_time), ':', 1) AS INT) * 3600
             + CAST(split_part(trim(start_time), ':', 2) AS INT) * 60
             + coalesce(TRY_CAST(nullif(split_part(trim(start_time), ':', 3), '') AS INT), 0) AS start_sod
    FROM timetable_departures
    WHERE direction IN ('Ida', 'Ret')
      AND regexp_full_match(trim(start_time), '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
)
SELECT plan_date, service, direction, day_type, CAST(start_sod - start_sod % 1800 AS INT) AS half_hour_sod,
       CAST(count(*) AS BIGINT) AS departures
FROM dep
GROUP BY ALL
