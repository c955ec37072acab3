-- Observed trips with every period of their day type containing the half hour.
WITH obs AS (
    SELECT trip_id,
           CASE day_type WHEN 'Laboral' THEN 1 WHEN 'Sábado' THEN 2 WHEN 'Domingo' THEN 3 END AS day_type,
           CASE WHEN regexp_full_match(trim(half_hour), '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
                THEN CAST(split_part(trim(half_hour), ':', 1) AS INT) * 3600
                   + CAST(split_part(trim(half_hour), ':', 2) AS INT) * 60
                   + coalesce(TRY_CAST(nullif(split_part(trim(half_hour), ':', 3), '') AS INT), 0) END AS half_hour_sod
    FROM observed_trips
    WHERE coalesce(
             CASE WHEN regexp_full_match(trim(trip_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                  THEN CAST(try_strptime(trim(trip_date), '%d-%m-%Y') AS DATE) END,
             CASE WHEN regexp_full_match(trim(trip_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                  THEN CAST(try_strptime(trim(trip_date), '%d/%m/%Y') AS DATE) END) IS NOT NULL
), periods AS (
    SELECT day_type,
           CAST(split_part(start_time, ':', 1) AS INT) * 3600 + CAST(split_part(start_time, ':', 2) AS INT) * 60
             + CAST(split_part(start_time, ':', 3) AS INT) AS lo,
           CAST(split_part(end_time, ':', 1) AS INT) * 3600 + CAST(split_part(end_time, ':', 2) AS INT) * 60
             + CAST(split_part(end_time, ':', 3) AS INT) AS hi,
           period
    FROM period_ranges
)
SELECT o.trip_id, o.day_type, o.half_hour_sod, p.period AS slot_period
FROM obs o LEFT JOIN periods p
  ON o.day_type = p.day_type AND o.half_hour_sod >= p.lo AND o.half_hour_sod < p.hi
