-- Start and end timestamps on the trip's own date (even when the end wraps).
WITH t AS (
    SELECT trip_id,
           coalesce(
             CASE WHEN regexp_full_match(trim(trip_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                  THEN CAST(try_strptime(trim(trip_date), '%d-%m-%Y') AS DATE) END,
             CASE WHEN regexp_full_match(trim(trip_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                  THEN CAST(try_strptime(trim(trip_date), '%d/%m/%Y') AS DATE) END) AS d,
           CASE WHEN regexp_full_match(trim(start_time), '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
                THEN CAST(split_part(trim(start_time), ':', 1) AS INT) * 3600
                   + CAST(split_part(trim(start_time), ':', 2) AS INT) * 60
                   + coalesce(TRY_CAST(nullif(split_part(trim(start_time), ':', 3), '') AS INT), 0) END AS s,
           CASE WHEN regexp_full_match(trim(end_time), '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
                THEN CAST(split_part(trim(end_time), ':', 1) AS INT) * 3600
                   + CAST(split_part(trim(end_time), ':', 2) AS INT) * 60
                   + coalesce(TRY_CAST(nullif(split_part(trim(end_time), ':', 3), '') AS INT), 0) END AS e
    FROM observed_trips
)
SELECT trip_id, CAST(d AS TIMESTAMP) + to_seconds(s) AS start_ts, CAST(d AS TIMESTAMP) + to_seconds(e) AS end_ts
FROM t
