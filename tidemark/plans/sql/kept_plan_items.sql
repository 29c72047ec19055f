-- Training plan items whose label matches neither 'staging' nor 'tmp'.
WITH d AS (
    SELECT table_catalog, table_schema, table_name,
        'The following columns are in the ' || table_name || ' table in the ' || table_catalog || ' database:' || chr(10) || chr(10)
        || '| TABLE_CATALOG | TABLE_SCHEMA | TABLE_NAME | COLUMN_NAME | DATA_TYPE | COMMENT |' || chr(10)
        || string_agg('| ' || table_catalog || ' | ' || table_schema || ' | ' || table_name || ' | ' || column_name || ' | '
                      || data_type || ' | ' || coalesce(comment, '') || ' |', chr(10)
                      ORDER BY column_name, data_type, coalesce(comment, '')) AS doc
    FROM schema_columns WHERE lower(table_schema) <> 'information_schema' GROUP BY table_catalog, table_schema, table_name
), p AS (
    SELECT 'is' AS item_type, table_catalog || '.' || table_schema AS item_group, table_name AS item_name, doc AS item_value,
        'Train on Information Schema: ' || table_catalog || '.' || table_schema || ' ' || table_name AS label
    FROM d
)
SELECT * FROM p WHERE lower(label) NOT LIKE '%staging%' AND lower(label) NOT LIKE '%tmp%'
