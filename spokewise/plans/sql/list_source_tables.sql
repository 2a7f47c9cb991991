SELECT DISTINCT table_schema, table_name FROM source_catalog WHERE table_type = 'BASE TABLE'
