-- Plates without hyphens, and with one hyphen before the last two characters.
SELECT trip_id,
       replace(upper(trim(plate)), '-', '') AS plain,
       CASE WHEN length(replace(upper(trim(plate)), '-', '')) >= 2
            THEN left(replace(upper(trim(plate)), '-', ''), length(replace(upper(trim(plate)), '-', '')) - 2)
                 || '-' || right(replace(upper(trim(plate)), '-', ''), 2)
            ELSE replace(upper(trim(plate)), '-', '') END AS hyphenated
FROM observed_trips
