-- Typed plan rows: operator and plan date from parametros_U<n>_dd_MM_yyyy.xlsx,
-- labels encoded exactly, rows with a null outside profile dropped.
WITH typed AS (
    SELECT regexp_extract(source_file, '(U[0-9]+)_', 1) AS unit,
           CAST(try_strptime(regexp_extract(source_file, '([0-9]{2}_[0-9]{2}_[0-9]{4})\.[A-Za-z]+$', 1), '%d_%m_%Y') AS DATE) AS plan_date,
           service,
           CASE direction WHEN 'Ida' THEN 1 WHEN 'Ret' THEN 2 END AS direction,
           CASE day_type WHEN 'Laboral' THEN 1 WHEN 'Sábado' THEN 2 WHEN 'Domingo' THEN 3 END AS day_type,
           CASE WHEN regexp_full_match(trim(half_hour), '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
                THEN CAST(split_part(trim(half_hour), ':', 1) AS INT) * 3600
                   + CAST(split_part(trim(half_hour), ':', 2) AS INT) * 60 END AS half_hour_sod,
           speed_kmh, base_km, total_km, n_departures, profile
    FROM plan_params
)
SELECT * FROM typed
WHERE unit <> '' AND plan_date IS NOT NULL AND service IS NOT NULL AND direction IS NOT NULL
  AND day_type IS NOT NULL AND half_hour_sod IS NOT NULL AND speed_kmh IS NOT NULL
  AND base_km IS NOT NULL AND total_km IS NOT NULL AND n_departures IS NOT NULL
