WITH /*counts*/,
t AS (
  SELECT DISTINCT table_schema, table_name,
         replace(table_schema || '_' || table_name, '.', '_') AS staged_table
  FROM source_catalog WHERE table_type = 'BASE TABLE'
),
flagged AS (SELECT *, count(*) OVER (PARTITION BY staged_table) AS uses FROM t)
SELECT f.table_schema || '.' || f.table_name AS source_table, f.staged_table,
       CASE WHEN f.uses > 1 THEN 'collision' WHEN c.n IS NOT NULL THEN 'staged' ELSE 'absent' END AS status,
       CASE WHEN f.uses = 1 THEN c.n END AS row_count
FROM flagged f LEFT JOIN counts c ON c.name = f.staged_table
