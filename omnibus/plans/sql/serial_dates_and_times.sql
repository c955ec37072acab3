-- Day serials since 1899-12-30 and start times as fractions of a day.
SELECT trip_id,
       CAST(coalesce(
         CASE WHEN regexp_full_match(trim(trip_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              THEN CAST(try_strptime(trim(trip_date), '%d-%m-%Y') AS DATE) END,
         CASE WHEN regexp_full_match(trim(trip_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(trim(trip_date), '%d/%m/%Y') AS DATE) END) - DATE '1899-12-30' AS INT) AS date_serial,
       CASE WHEN regexp_full_match(trim(start_time), '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
            THEN (CAST(split_part(trim(start_time), ':', 1) AS INT) * 3600
                + CAST(split_part(trim(start_time), ':', 2) AS INT) * 60
                + coalesce(TRY_CAST(nullif(split_part(trim(start_time), ':', 3), '') AS INT), 0)) / 86400.0 END
         AS start_frac
FROM observed_trips
