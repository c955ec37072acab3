-- The registry row with the smallest (source_file, source_row) of each plate.
SELECT plate, unit, seats, reg_date, source_file, source_row
FROM (
    SELECT upper(trim(plate)) AS plate, unit, seats, reg_date, source_file, source_row,
           row_number() OVER (PARTITION BY upper(trim(plate)) ORDER BY source_file, source_row) AS rn
    FROM plate_registry
)
WHERE rn = 1
