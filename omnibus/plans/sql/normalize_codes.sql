-- Upper-cased keys, short operator code and numeric period of each empty trip.
SELECT upper(service) AS service, upper(direction) AS direction,
       CASE WHEN regexp_matches(trim(unit), '^U[0-9]+') THEN regexp_extract(trim(unit), '^(U[0-9]+)', 1)
            ELSE left(trim(unit), 2) END AS unit_code,
       CASE WHEN regexp_full_match(trim(period), '[0-9]+') THEN CAST(trim(period) AS INT) END AS period_no
FROM empty_trips
