-- Start times floored to 1, 10 and 30 minutes.
WITH t AS (
    SELECT trip_id,
           CASE WHEN regexp_full_match(trim(start_time), '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
                THEN CAST(split_part(trim(start_time), ':', 1) AS INT) * 3600
                   + CAST(split_part(trim(start_time), ':', 2) AS INT) * 60
                   + coalesce(TRY_CAST(nullif(split_part(trim(start_time), ':', 3), '') AS INT), 0) END AS s
    FROM observed_trips
)
SELECT trip_id, s - s % 60 AS minute_sod, s - s % 600 AS slot_sod, s - s % 1800 AS half_hour_sod FROM t
