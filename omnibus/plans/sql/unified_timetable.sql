-- Flat timetable rows, typed and encoded, with every incomplete row dropped.
WITH t AS (
    SELECT source_row, service,
           CASE direction WHEN 'Ida' THEN 1 WHEN 'Ret' THEN 2 END AS direction,
           CASE day_type WHEN 'Laboral' THEN 1 WHEN 'Sábado' THEN 2 WHEN 'Domingo' THEN 3 END AS day_type,
           CASE WHEN regexp_full_match(trim(start_time), '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
                THEN CAST(split_part(trim(start_time), ':', 1) AS INT) * 3600
                   + CAST(split_part(trim(start_time), ':', 2) AS INT) * 60
                   + coalesce(TRY_CAST(nullif(split_part(trim(start_time), ':', 3), '') AS INT), 0) END AS start_sod,
           bus_type
    FROM timetable_departures
)
SELECT * FROM t
WHERE source_row IS NOT NULL AND service IS NOT NULL AND direction IS NOT NULL AND day_type IS NOT NULL
  AND start_sod IS NOT NULL AND bus_type IS NOT NULL
