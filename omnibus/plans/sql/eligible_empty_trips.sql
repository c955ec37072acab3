-- Empty trips left-joined in order to service codes, the period crosswalk,
-- service and period exclusions, indicators and the plate's first registry
-- row; kept when no reason or remark is set and validity is 'OK'.
WITH trips AS (
    SELECT CAST(try_strptime(trip_date, '%d-%m-%Y') AS DATE) AS trip_date, unit,
           upper(service) AS service, period, plate, upper(direction) AS direction,
           CAST(split_part(start_time, ':', 1) AS INT) * 3600 + CAST(split_part(start_time, ':', 2) AS INT) * 60
             + CAST(split_part(start_time, ':', 3) AS INT) AS start_sod,
           CAST(split_part(end_time, ':', 1) AS INT) * 3600 + CAST(split_part(end_time, ':', 2) AS INT) * 60
             + CAST(split_part(end_time, ':', 3) AS INT) AS end_sod
    FROM empty_trips
), codes AS (
    SELECT upper(service) AS s, upper(direction) AS d, plan_code, tracking_code, validity FROM service_codes
), pairs AS (
    SELECT DISTINCT period AS p, tracking_period FROM period_ranges
), by_service AS (
    SELECT upper(direction) AS d, upper(service) AS s, upper(period) AS p, reason
    FROM trip_exclusions WHERE scope = 'service'
), by_period AS (
    SELECT upper(period) AS p, reason FROM trip_exclusions WHERE scope = 'period'
), ind AS (
    SELECT tracking_period, upper(direction) AS d, plan_code, ind_date, remark, planned_km FROM sspd_indicators
), firsts AS (
    SELECT plate, seats FROM (
        SELECT upper(trim(plate)) AS plate, seats,
               row_number() OVER (PARTITION BY upper(trim(plate)) ORDER BY source_file, source_row) AS rn
        FROM plate_registry) WHERE rn = 1
)
SELECT t.trip_date, t.unit, t.service, t.direction, t.period, t.plate, t.start_sod, t.end_sod,
       c.plan_code, pr.tracking_period, f.seats, i.planned_km
FROM trips t
LEFT JOIN codes c ON t.service = c.s AND t.direction = c.d
LEFT JOIN pairs pr ON t.period = pr.p
LEFT JOIN by_service xs ON t.direction = xs.d AND t.service = xs.s AND upper(t.period) = xs.p
LEFT JOIN by_period xp ON upper(t.period) = xp.p
LEFT JOIN ind i ON pr.tracking_period = i.tracking_period AND t.direction = i.d
               AND c.plan_code = i.plan_code AND t.trip_date = i.ind_date
LEFT JOIN firsts f ON t.plate = f.plate
WHERE xs.reason IS NULL AND xp.reason IS NULL AND i.remark IS NULL AND upper(c.validity) = 'OK'
