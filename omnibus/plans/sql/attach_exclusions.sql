-- Empty trips with the reasons of service-level exclusions by (direction,
-- service, period) and of period-level exclusions by period.
WITH trips AS (
    SELECT CAST(try_strptime(trip_date, '%d-%m-%Y') AS DATE) AS trip_date, unit,
           upper(service) AS service, period, plate, upper(direction) AS direction,
           CAST(split_part(start_time, ':', 1) AS INT) * 3600 + CAST(split_part(start_time, ':', 2) AS INT) * 60
             + CAST(split_part(start_time, ':', 3) AS INT) AS start_sod
    FROM empty_trips
), by_service AS (
    SELECT upper(direction) AS d, upper(service) AS s, upper(period) AS p, reason
    FROM trip_exclusions WHERE scope = 'service'
), by_period AS (
    SELECT upper(period) AS p, reason FROM trip_exclusions WHERE scope = 'period'
)
SELECT t.trip_date, t.service, t.direction, t.period, t.plate, t.start_sod,
       xs.reason AS service_reason, xp.reason AS period_reason
FROM trips t
LEFT JOIN by_service xs ON t.direction = xs.d AND t.service = xs.s AND upper(t.period) = xs.p
LEFT JOIN by_period xp ON upper(t.period) = xp.p
