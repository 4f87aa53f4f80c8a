SELECT attempt_id, field.name AS field_name, field.data_type AS data_type, coalesce(field.required, false) AS required
FROM (SELECT attempt_id, unnest(output_fields) AS field, generate_subscripts(output_fields, 1) AS pos FROM task_runs)
WHERE field.name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY attempt_id, field.name ORDER BY pos) = 1
