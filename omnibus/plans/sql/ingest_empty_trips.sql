-- Typed empty trips: date, start and end parsed; service and direction upper-cased.
SELECT CAST(try_strptime(trim(trip_date), '%d-%m-%Y') AS DATE) AS trip_date, unit,
       upper(service) AS service, period, plate, upper(direction) AS direction,
       CAST(split_part(start_time, ':', 1) AS INT) * 3600 + CAST(split_part(start_time, ':', 2) AS INT) * 60
         + CAST(split_part(start_time, ':', 3) AS INT) AS start_sod,
       CAST(split_part(end_time, ':', 1) AS INT) * 3600 + CAST(split_part(end_time, ':', 2) AS INT) * 60
         + CAST(split_part(end_time, ':', 3) AS INT) AS end_sod,
       transactions, speed, mean_speed, mean_transactions
FROM empty_trips
