-- Each typed departure with the unit and public code of its service's first
-- dictionary row by direction, then tracking code.
WITH firsts AS (
    SELECT service, unit, public_code FROM (
        SELECT service, unit, public_code,
               row_number() OVER (PARTITION BY service ORDER BY direction, tracking_code) AS rn
        FROM service_codes) WHERE rn = 1
)
SELECT d.source_row, d.service, f.unit, f.public_code
FROM timetable_departures d LEFT JOIN firsts f ON d.service = f.service
WHERE d.direction IN ('Ida', 'Ret')
  AND regexp_full_match(trim(d.start_time), '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
