-- One Markdown column list per table, skipping the information schema.
SELECT table_catalog, table_schema, table_name,
    'The following columns are in the ' || table_name || ' table in the ' || table_catalog || ' database:' || chr(10) || chr(10)
    || '| TABLE_CATALOG | TABLE_SCHEMA | TABLE_NAME | COLUMN_NAME | DATA_TYPE | COMMENT |' || chr(10)
    || string_agg('| ' || table_catalog || ' | ' || table_schema || ' | ' || table_name || ' | ' || column_name || ' | '
                  || data_type || ' | ' || coalesce(comment, '') || ' |', chr(10)
                  ORDER BY column_name, data_type, coalesce(comment, '')) AS doc
FROM schema_columns WHERE lower(table_schema) <> 'information_schema'
GROUP BY table_catalog, table_schema, table_name
