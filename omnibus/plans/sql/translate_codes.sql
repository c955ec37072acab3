-- Empty trips left-joined to service codes by (service, direction) and to the
-- distinct (period, tracking period) pairs; repeated keys fan out.
WITH trips AS (
    SELECT CAST(try_strptime(trip_date, '%d-%m-%Y') AS DATE) AS trip_date, unit,
           upper(service) AS service, period, plate, upper(direction) AS direction,
           CAST(split_part(start_time, ':', 1) AS INT) * 3600 + CAST(split_part(start_time, ':', 2) AS INT) * 60
             + CAST(split_part(start_time, ':', 3) AS INT) AS start_sod
    FROM empty_trips
), codes AS (
    SELECT upper(service) AS s, upper(direction) AS d, plan_code, tracking_code, validity FROM service_codes
), pairs AS (
    SELECT DISTINCT period AS p, tracking_period FROM period_ranges
)
SELECT t.trip_date, t.service, t.direction, t.period, t.plate, t.start_sod,
       c.plan_code, c.tracking_code, c.validity, pr.tracking_period
FROM trips t
LEFT JOIN codes c ON t.service = c.s AND t.direction = c.d
LEFT JOIN pairs pr ON t.period = pr.p
