-- Operator, service, day type and direction blocks with at least one
-- departure, stamped with the validity dates 2024-03-01 to 2024-04-30.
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
)
SELECT DISTINCT unit, service, day_type, direction,
       DATE '2024-03-01' AS valid_from, DATE '2024-04-30' AS valid_to
FROM dep
