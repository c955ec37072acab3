-- Encoded departure labels shown in each report style.
SELECT source_row,
       CASE direction WHEN 'Ida' THEN 'Ida' WHEN 'Ret' THEN 'Retorno' END AS dir_report,
       CASE direction WHEN 'Ida' THEN 'I' WHEN 'Ret' THEN 'R' END AS dir_short,
       CASE direction WHEN 'Ida' THEN 'Ida' WHEN 'Ret' THEN 'Regreso' END AS dir_long,
       CASE WHEN day_type IN ('Laboral', 'Sábado', 'Domingo') THEN day_type END AS day_label
FROM timetable_departures
WHERE direction IN ('Ida', 'Ret')
  AND regexp_full_match(trim(start_time), '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
