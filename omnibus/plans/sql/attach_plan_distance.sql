-- Empty trips with codes and tracking period, left-joined to the indicators
-- by tracking period, upper-cased direction, plan code and date.
WITH trips AS (
    SELECT CAST(try_strptime(trip_date, '%d-%m-%Y') AS DATE) AS trip_date, unit,
           upper(service) AS service, period, plate, upper(direction) AS direction,
           CAST(split_part(start_time, ':', 1) AS INT) * 3600 + CAST(split_part(start_time, ':', 2) AS INT) * 60
             + CAST(split_part(start_time, ':', 3) AS INT) AS start_sod
    FROM empty_trips
), codes AS (
    SELECT upper(service) AS s, upper(direction) AS d, plan_code FROM service_codes
), pairs AS (
    SELECT DISTINCT period AS p, tracking_period FROM period_ranges
), ind AS (
    SELECT tracking_period, upper(direction) AS d, plan_code, ind_date, remark, planned_km FROM sspd_indicators
)
SELECT t.trip_date, t.service, t.direction, t.period, t.plate, t.start_sod,
       c.plan_code, pr.tracking_period, i.remark, i.planned_km
FROM trips t
LEFT JOIN codes c ON t.service = c.s AND t.direction = c.d
LEFT JOIN pairs pr ON t.period = pr.p
LEFT JOIN ind i ON pr.tracking_period = i.tracking_period AND t.direction = i.d
               AND c.plan_code = i.plan_code AND t.trip_date = i.ind_date
