-- Start times as seconds since midnight and back as HH:mm and HH:mm:ss.
WITH t AS (
    SELECT trip_id,
           CASE WHEN regexp_full_match(trim(start_time), '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
                THEN CAST(split_part(trim(start_time), ':', 1) AS INT) * 3600
                   + CAST(split_part(trim(start_time), ':', 2) AS INT) * 60
                   + coalesce(TRY_CAST(nullif(split_part(trim(start_time), ':', 3), '') AS INT), 0) END AS s
    FROM observed_trips
)
SELECT trip_id, s AS start_sod,
       lpad(CAST(s // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST(s % 3600 // 60 AS VARCHAR), 2, '0') AS start_hm,
       lpad(CAST(s // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST(s % 3600 // 60 AS VARCHAR), 2, '0')
         || ':' || lpad(CAST(s % 60 AS VARCHAR), 2, '0') AS start_hms
FROM t
