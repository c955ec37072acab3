-- Plan labels encoded by exact match; anything else null.
SELECT source_file, service,
       CASE direction WHEN 'Ida' THEN 1 WHEN 'Ret' THEN 2 END AS direction,
       CASE day_type WHEN 'Laboral' THEN 1 WHEN 'Sábado' THEN 2 WHEN 'Domingo' THEN 3 END AS day_type,
       half_hour
FROM plan_params
