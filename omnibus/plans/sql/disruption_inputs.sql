-- Planned departures and mean speed per period, with their text key.
WITH stats AS (
    WITH plan AS (
        SELECT CAST(try_strptime(regexp_extract(source_file, '([0-9]{2}_[0-9]{2}_[0-9]{4})\.[A-Za-z]+$', 1), '%d_%m_%Y') AS DATE) AS plan_date,
               regexp_extract(source_file, '(U[0-9]+)_', 1) AS unit,
               service,
               CASE direction WHEN 'Ida' THEN 1 WHEN 'Ret' THEN 2 END AS direction,
               CASE day_type WHEN 'Laboral' THEN 1 WHEN 'Sábado' THEN 2 WHEN 'Domingo' THEN 3 END AS day_type,
               CASE WHEN regexp_full_match(trim(half_hour), '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
                    THEN CAST(split_part(trim(half_hour), ':', 1) AS INT) * 3600
                       + CAST(split_part(trim(half_hour), ':', 2) AS INT) * 60 END AS half_hour_sod,
               speed_kmh, base_km, total_km, n_departures
        FROM plan_params
    ), kept AS (
        SELECT * FROM plan
        WHERE unit <> '' AND plan_date IS NOT NULL AND service IS NOT NULL AND direction IS NOT NULL
          AND day_type IS NOT NULL AND half_hour_sod IS NOT NULL AND speed_kmh IS NOT NULL
          AND base_km IS NOT NULL AND total_km IS NOT NULL AND n_departures IS NOT NULL
          AND speed_kmh > 0
    ), periods AS (
        SELECT day_type,
               CAST(split_part(start_time, ':', 1) AS INT) * 3600 + CAST(split_part(start_time, ':', 2) AS INT) * 60
                 + CAST(split_part(start_time, ':', 3) AS INT) AS lo,
               CAST(split_part(end_time, ':', 1) AS INT) * 3600 + CAST(split_part(end_time, ':', 2) AS INT) * 60
                 + CAST(split_part(end_time, ':', 3) AS INT) AS hi,
               period
        FROM period_ranges
    )
    SELECT k.plan_date, k.service, k.direction, k.day_type, p.period,
           CAST(sum(k.n_departures) AS BIGINT) AS departures, avg(k.speed_kmh) AS mean_speed
    FROM kept k, periods p
    WHERE k.day_type = p.day_type AND k.half_hour_sod >= p.lo AND k.half_hour_sod < p.hi
    GROUP BY ALL
)
SELECT plan_key, plan_date, service, direction, day_type, period, departures, mean_speed FROM (
    SELECT *, CAST(plan_date - DATE '1899-12-30' AS INT) || '-' || service || '-'
              || CASE direction WHEN 1 THEN 'I' WHEN 2 THEN 'R' END || '-' || period AS plan_key
    FROM stats)
