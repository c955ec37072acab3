-- Zone visits (as zone_visits.sql) with the bus's operator on the entry date
-- and on the exit date; visits without both are dropped, repeats fan out.
WITH visits AS (
    WITH pings AS (
        SELECT upper(trim(plate)) AS plate,
               CAST(trim(lat) AS DOUBLE) AS lat, CAST(trim(lon) AS DOUBLE) AS lon,
               CAST(try_strptime(trim(gps_time), '%Y%m%d%H%M%S') AS TIMESTAMP) AS ts,
               route, source_file
        FROM gps_pings
        WHERE regexp_full_match(trim(lat), '[+-]?[0-9]+(\.[0-9]+)?')
          AND regexp_full_match(trim(lon), '[+-]?[0-9]+(\.[0-9]+)?')
          AND regexp_full_match(trim(gps_time), '[0-9]{14}')
          AND try_strptime(trim(gps_time), '%Y%m%d%H%M%S') IS NOT NULL
    ), box AS (
        SELECT zone, min(lat) - 0.005 AS lo_lat, max(lat) + 0.005 AS hi_lat,
               min(lon) - 0.005 AS lo_lon, max(lon) + 0.005 AS hi_lon
        FROM zone_vertices GROUP BY zone
    ), edges AS (
        SELECT zone, lon AS x1, lat AS y1,
               coalesce(lead(lon) OVER w, first_value(lon) OVER w) AS x2,
               coalesce(lead(lat) OVER w, first_value(lat) OVER w) AS y2
        FROM zone_vertices
        WINDOW w AS (PARTITION BY zone ORDER BY vertex_seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    ), near AS (
        SELECT DISTINCT b.zone, p.plate, p.lat, p.lon, p.ts, p.route, p.source_file
        FROM pings p JOIN box b
          ON p.lat BETWEEN b.lo_lat AND b.hi_lat AND p.lon BETWEEN b.lo_lon AND b.hi_lon
        WHERE p.ts IS NOT NULL
    ), flagged AS (
        SELECT n.zone, n.plate, n.lat, n.lon, n.ts, n.route, n.source_file,
               (sum(CASE WHEN (e.y1 > n.lat) <> (e.y2 > n.lat)
                          AND n.lon < (e.x2 - e.x1) * (n.lat - e.y1) / (e.y2 - e.y1) + e.x1
                         THEN 1 ELSE 0 END) % 2 = 1)
               AND NOT bool_or((e.x2 - e.x1) * (n.lat - e.y1) - (e.y2 - e.y1) * (n.lon - e.x1) = 0
                               AND n.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                               AND n.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS inside
        FROM near n JOIN edges e ON n.zone = e.zone
        GROUP BY n.zone, n.plate, n.lat, n.lon, n.ts, n.route, n.source_file
    ), numbered AS (
        SELECT *, sum(CASE WHEN inside THEN 0 ELSE 1 END) OVER (
                   PARTITION BY zone, plate, source_file
                   ORDER BY ts, lat, lon, route NULLS FIRST
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp,
               row_number() OVER (PARTITION BY zone, plate, source_file
                                  ORDER BY ts, lat, lon, route NULLS FIRST) AS rn
        FROM flagged
    ), visits AS (
        SELECT zone, plate, source_file,
               arg_min_null(ts, rn) AS entry_ts, arg_max_null(ts, rn) AS exit_ts,
               arg_min_null(route, rn) AS entry_route, arg_max_null(route, rn) AS exit_route
        FROM numbered WHERE inside
        GROUP BY zone, plate, source_file, grp
    )
    SELECT zone, plate, source_file, entry_ts, exit_ts,
           CAST(epoch(exit_ts) - epoch(entry_ts) AS BIGINT) AS dwell_s, entry_route, exit_route
    FROM visits
    WHERE epoch(exit_ts) - epoch(entry_ts) >= 600
), reg AS (
    SELECT upper(trim(plate)) AS plate, unit,
           CAST(strptime(regexp_extract(source_file, '([0-9]{8})\.xlsx$', 1), '%d%m%Y') AS DATE) AS reg_date
    FROM plate_registry
)
SELECT v.zone, v.plate, v.entry_ts, v.exit_ts, v.dwell_s, e.unit AS entry_unit, x.unit AS exit_unit
FROM visits v
JOIN reg e ON v.plate = e.plate AND CAST(v.entry_ts AS DATE) = e.reg_date
JOIN reg x ON v.plate = x.plate AND CAST(v.exit_ts AS DATE) = x.reg_date
