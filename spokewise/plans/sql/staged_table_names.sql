WITH t AS (
  SELECT DISTINCT table_schema, table_name,
         replace(table_schema || '_' || table_name, '.', '_') AS staged_name
  FROM source_catalog WHERE table_type = 'BASE TABLE'
)
SELECT table_schema, table_name, staged_name,
       count(*) OVER (PARTITION BY staged_name) > 1 AS collides
FROM t
