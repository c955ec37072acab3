-- Duration text h:mm:ss to seconds; hours may pass 23; malformed is null.
SELECT trip_id,
       CASE WHEN regexp_full_match(trim(duration), '[0-9]+:[0-5]?[0-9]:[0-5]?[0-9]')
            THEN CAST(split_part(trim(duration), ':', 1) AS BIGINT) * 3600
               + CAST(split_part(trim(duration), ':', 2) AS BIGINT) * 60
               + CAST(split_part(trim(duration), ':', 3) AS BIGINT) END AS duration_s
FROM observed_trips
