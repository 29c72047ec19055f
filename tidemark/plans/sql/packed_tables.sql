-- Ranked table docs of each run's catalog packed within 14,000 tokens.
WITH d AS (
    SELECT table_catalog, table_schema, table_name,
        'The following columns are in the ' || table_name || ' table in the ' || table_catalog || ' database:' || chr(10) || chr(10)
        || '| TABLE_CATALOG | TABLE_SCHEMA | TABLE_NAME | COLUMN_NAME | DATA_TYPE | COMMENT |' || chr(10)
        || string_agg('| ' || table_catalog || ' | ' || table_schema || ' | ' || table_name || ' | ' || column_name || ' | '
                      || data_type || ' | ' || coalesce(comment, '') || ' |', chr(10)
                      ORDER BY column_name, data_type, coalesce(comment, '')) AS doc
    FROM schema_columns WHERE lower(table_schema) <> 'information_schema' GROUP BY table_catalog, table_schema, table_name
), j AS (
    SELECT r.run_id, d.table_schema, d.table_name, length(d.doc) AS len, length(r.question) AS ql,
        row_number() OVER w AS rank,
        coalesce(sum(length(d.doc) + 2) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM query_runs r JOIN d ON d.table_catalog = r.database
    WINDOW w AS (PARTITION BY r.run_id ORDER BY d.table_schema, d.table_name)
), f AS (
    SELECT *, min(CASE WHEN NOT ((ql + 12 + before + len) / 4.0 < 14000) THEN rank END) OVER (PARTITION BY run_id) AS stop FROM j
)
SELECT run_id, rank::INTEGER AS rank, table_schema, table_name FROM f WHERE stop IS NULL OR rank < stop
