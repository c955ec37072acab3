-- Observed trips, km, hours and km/hours per service, direction, date, day
-- type and half hour, over trips with a valid date, a duration and a known direction.
WITH obs AS (
    SELECT service,
           CASE WHEN upper(trim(direction)) = 'IDA' THEN 1
                WHEN upper(trim(direction)) IN ('RET', 'RETORNO', 'REGRESO') THEN 2 END AS direction,
           coalesce(
             CASE WHEN regexp_full_match(trim(trip_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                  THEN CAST(try_strptime(trim(trip_date), '%d-%m-%Y') AS DATE) END,
             CASE WHEN regexp_full_match(trim(trip_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                  THEN CAST(try_strptime(trim(trip_date), '%d/%m/%Y') AS DATE) END) AS trip_date,
           CASE day_type WHEN 'Laboral' THEN 1 WHEN 'Sábado' THEN 2 WHEN 'Domingo' THEN 3 END AS day_type,
           CASE WHEN regexp_full_match(trim(half_hour), '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
                THEN CAST(split_part(trim(half_hour), ':', 1) AS INT) * 3600
                   + CAST(split_part(trim(half_hour), ':', 2) AS INT) * 60
                   + coalesce(TRY_CAST(nullif(split_part(trim(half_hour), ':', 3), '') AS INT), 0) END AS half_hour_sod,
           distance_m,
           CASE WHEN regexp_full_match(trim(duration), '[0-9]+:[0-5]?[0-9]:[0-5]?[0-9]')
                THEN CAST(split_part(trim(duration), ':', 1) AS BIGINT) * 3600
                   + CAST(split_part(trim(duration), ':', 2) AS BIGINT) * 60
                   + CAST(split_part(trim(duration), ':', 3) AS BIGINT) END AS duration_s
    FROM observed_trips
), g AS (
    SELECT service, direction, trip_date, day_type, half_hour_sod,
           CAST(count(*) AS BIGINT) AS trips,
           sum(distance_m) / 1000.0 AS km,
           CAST(sum(duration_s) AS DOUBLE) / 3600.0 AS hours
    FROM obs
    WHERE trip_date IS NOT NULL AND duration_s IS NOT NULL AND direction IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN hours <> 0 THEN km / hours END AS speed FROM g
