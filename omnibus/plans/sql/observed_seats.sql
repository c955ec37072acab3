-- Seats of observed trips per service, direction, period and date: every
-- distinct non-null seat count of the trip's plate, unknown plates adding 0.
WITH obs AS (
    SELECT service,
           CASE WHEN upper(trim(direction)) = 'IDA' THEN 1
                WHEN upper(trim(direction)) IN ('RET', 'RETORNO', 'REGRESO') THEN 2 END AS direction,
           period,
           coalesce(
             CASE WHEN regexp_full_match(trim(trip_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                  THEN CAST(try_strptime(trim(trip_date), '%d-%m-%Y') AS DATE) END,
             CASE WHEN regexp_full_match(trim(trip_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                  THEN CAST(try_strptime(trim(trip_date), '%d/%m/%Y') AS DATE) END) AS trip_date,
           replace(upper(trim(plate)), '-', '') AS plate
    FROM observed_trips
), caps AS (
    SELECT DISTINCT replace(upper(trim(plate)), '-', '') AS plate, seats
    FROM plate_registry WHERE seats IS NOT NULL
)
SELECT o.service, o.direction, o.period, o.trip_date,
       CAST(coalesce(sum(c.seats), 0) AS BIGINT) AS observed_seats
FROM obs o LEFT JOIN caps c ON o.plate = c.plate
WHERE o.trip_date IS NOT NULL
GROUP BY ALL
