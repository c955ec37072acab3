-- Empty trips with the seats of their plate's first registry row.
WITH trips AS (
    SELECT CAST(try_strptime(trip_date, '%d-%m-%Y') AS DATE) AS trip_date, unit,
           upper(service) AS service, period, plate, upper(direction) AS direction,
           CAST(split_part(start_time, ':', 1) AS INT) * 3600 + CAST(split_part(start_time, ':', 2) AS INT) * 60
             + CAST(split_part(start_time, ':', 3) AS INT) AS start_sod
    FROM empty_trips
), firsts AS (
    SELECT plate, seats FROM (
        SELECT upper(trim(plate)) AS plate, seats,
               row_number() OVER (PARTITION BY upper(trim(plate)) ORDER BY source_file, source_row) AS rn
        FROM plate_registry) WHERE rn = 1
)
SELECT t.trip_date, t.service, t.direction, t.plate, t.start_sod, f.seats
FROM trips t LEFT JOIN firsts f ON t.plate = f.plate
