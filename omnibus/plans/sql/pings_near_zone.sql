-- Every clean ping against every zone's box widened by 0.005 degrees.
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
)
SELECT b.zone, p.plate, p.ts, p.lat, p.lon, p.route, p.source_file
FROM pings p, box b
WHERE p.lat BETWEEN b.lo_lat AND b.hi_lat AND p.lon BETWEEN b.lo_lon AND b.hi_lon
