-- Plate-day registry from Consolidado_RED_ddMMyyyy.xlsx files, dated by name.
SELECT replace(upper(trim(plate)), '-', '') AS plate, unit, seats,
       CAST(strptime(regexp_extract(source_file, '([0-9]{8})\.xlsx$', 1), '%d%m%Y') AS DATE) AS reg_date,
       source_file, source_row
FROM plate_registry
WHERE regexp_matches(source_file, '(^|/)Consolidado_RED_[0-9]{8}\.xlsx$')
