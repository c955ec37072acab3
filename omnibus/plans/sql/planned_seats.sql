-- Seats of planned departures (known bus types only) per plan date, service,
-- direction, day type and every period containing the start's half hour.
WITH dep AS (
    SELECT source_row,
           regexp_extract(source_file, '(U[0-9]+)_', 1) AS unit,
           CAST(try_strptime(regexp_extract(source_file, '([0-9]{8})\.[A-Za-z]+$', 1), '%d%m%Y') AS DATE) AS plan_date,
           service,
           CASE direction WHEN 'Ida' THEN 1 WHEN 'Ret' THEN 2 END AS direction,
           CASE day_type WHEN 'Laboral' THEN 1 WHEN 'Sábado' THEN 2 WHEN 'Domingo' THEN 3 END AS day_type,
           CAST(split_part(trim(start_time), ':', 1) AS INT) * 3600
             + CAST(split_part(trim(start_time), ':', 2) AS INT) * 60
             + coalesce(TRY_CAST(nullif(split_part(trim(start_time), ':', 3), '') AS INT), 0) AS start_sod,
           bus_type
    FROM timetable_departures
    WHERE direction IN ('Ida', 'Ret')
      AND regexp_full_match(trim(start_time), '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
), periods AS (
    SELECT day_type,
           CAST(split_part(start_time, ':', 1) AS INT) * 3600 + CAST(split_part(start_time, ':', 2) AS INT) * 60
             + CAST(split_part(start_time, ':', 3) AS INT) AS lo,
           CAST(split_part(end_time, ':', 1) AS INT) * 3600 + CAST(split_part(end_time, ':', 2) AS INT) * 60
             + CAST(split_part(end_time, ':', 3) AS INT) AS hi,
           period
    FROM period_ranges
)
SELECT d.plan_date, d.service, d.direction, d.day_type, p.period,
       CAST(coalesce(sum(m.seats), 0) AS BIGINT) AS planned_seats
FROM dep d
JOIN bus_models m ON d.bus_type = m.bus_type
JOIN periods p ON d.day_type = p.day_type AND d.start_sod - d.start_sod % 1800 >= p.lo
              AND d.start_sod - d.start_sod % 1800 < p.hi
GROUP BY ALL
