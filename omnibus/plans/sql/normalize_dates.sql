-- Trip dates d-M-yyyy, else d/M/yyyy; invalid calendar dates null.
SELECT trip_id, trip_date AS trip_date_text,
       coalesce(
         CASE WHEN regexp_full_match(trim(trip_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              THEN CAST(try_strptime(trim(trip_date), '%d-%m-%Y') AS DATE) END,
         CASE WHEN regexp_full_match(trim(trip_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(trim(trip_date), '%d/%m/%Y') AS DATE) END) AS trip_date
FROM observed_trips
