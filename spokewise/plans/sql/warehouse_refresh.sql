WITH /*fact*/, /*wcounts*/, /*counts*/,
staged AS (
  SELECT DISTINCT replace(table_schema || '_' || table_name, '.', '_') AS staged_table,
         count(*) OVER (PARTITION BY replace(table_schema || '_' || table_name, '.', '_')) AS uses
  FROM (SELECT DISTINCT table_schema, table_name FROM source_catalog WHERE table_type = 'BASE TABLE')
)
SELECT 'staging' AS stage, s.staged_table AS table_name, c.n AS row_count
FROM staged s JOIN counts c ON c.name = s.staged_table WHERE s.uses = 1
UNION ALL
SELECT CASE WHEN table_name IN ('sales_fact', 'rfm_factless', 'rfm_fact') THEN 'facts' ELSE 'dimensions' END,
       table_name, row_count FROM wcounts
UNION ALL
SELECT 'export', table_name, row_count FROM wcounts
