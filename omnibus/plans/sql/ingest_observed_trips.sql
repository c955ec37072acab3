-- Typed trip log: rows with a valid date, labels encoded, times and
-- durations in seconds, plate trimmed and upper-cased.
WITH t AS (
    SELECT trip_id, service,
           CASE WHEN upper(trim(direction)) = 'IDA' THEN 1
                WHEN upper(trim(direction)) IN ('RET', 'RETORNO', 'REGRESO') THEN 2 END AS direction,
           coalesce(
             CASE WHEN regexp_full_match(trim(trip_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                  THEN CAST(try_strptime(trim(trip_date), '%d-%m-%Y') AS DATE) END,
             CASE WHEN regexp_full_match(trim(trip_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                  THEN CAST(try_strptime(trim(trip_date), '%d/%m/%Y') AS DATE) END) AS trip_date,
           upper(trim(plate)) AS plate,
           CASE WHEN regexp_full_match(trim(start_time), '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
                THEN CAST(split_part(trim(start_time), ':', 1) AS INT) * 3600
                   + CAST(split_part(trim(start_time), ':', 2) AS INT) * 60
                   + coalesce(TRY_CAST(nullif(split_part(trim(start_time), ':', 3), '') AS INT), 0) END AS start_sod,
           CASE WHEN regexp_full_match(trim(end_time), '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
                THEN CAST(split_part(trim(end_time), ':', 1) AS INT) * 3600
                   + CAST(split_part(trim(end_time), ':', 2) AS INT) * 60
                   + coalesce(TRY_CAST(nullif(split_part(trim(end_time), ':', 3), '') AS INT), 0) END AS end_sod,
           period,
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
)
SELECT * FROM t WHERE trip_date IS NOT NULL
