-- Clean trades of the record log, in DuckDB: one row per log position, valid
-- JSON trades only, the first arrival per trade_id.  Shared prefix of the
-- reference queries over trades; they continue after the last CTE.
WITH rec AS (
    SELECT DISTINCT ON (topic, "partition", "offset")
        topic, "partition", "offset", "timestamp" AS arrival, value
    FROM trade_log
),
txt AS (
    SELECT *, try(decode(value)) AS s FROM rec
),
obj AS (
    SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS o FROM txt
),
fld AS (
    SELECT topic, "partition", "offset", arrival, value, o,
        json_type(o, '$.symbol') AS t_sym, json_extract_string(o, '$.symbol') AS sym,
        json_type(o, '$.price') AS t_price, json_extract_string(o, '$.price') AS s_price,
        json_type(o, '$.quantity') AS t_qty, json_extract_string(o, '$.quantity') AS s_qty,
        json_type(o, '$.timestamp') AS t_ts, json_extract_string(o, '$.timestamp') AS s_ts,
        json_extract_string(o, '$.trade_id') AS trade_id
    FROM obj
),
typed AS (
    SELECT *,
        CASE WHEN t_price IN ('UBIGINT', 'BIGINT', 'DOUBLE')
               OR (t_price = 'VARCHAR' AND regexp_full_match(s_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
             THEN try_cast(s_price AS DOUBLE) END AS x_price,
        CASE WHEN t_qty IN ('UBIGINT', 'BIGINT', 'DOUBLE')
               OR (t_qty = 'VARCHAR' AND regexp_full_match(s_qty, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
             THEN try_cast(s_qty AS DOUBLE) END AS x_qty,
        CASE WHEN t_ts = 'VARCHAR'
               AND regexp_full_match(s_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
             THEN try_cast(CASE WHEN regexp_matches(s_ts, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN s_ts ELSE s_ts || 'Z' END AS TIMESTAMPTZ)
        END AS x_ts
    FROM fld
),
parsed AS (
    SELECT topic, "partition", "offset", arrival, value,
        sym AS symbol,
        CASE WHEN isfinite(x_price) THEN x_price END AS price,
        CASE WHEN isfinite(x_qty) THEN x_qty END AS quantity,
        x_ts AS ts,
        trade_id,
        CASE
            WHEN o IS NULL THEN 'not_json'
            WHEN coalesce(t_sym, 'NULL') = 'NULL' OR coalesce(t_price, 'NULL') = 'NULL'
              OR coalesce(t_qty, 'NULL') = 'NULL' OR coalesce(t_ts, 'NULL') = 'NULL' THEN 'missing_field'
            WHEN t_sym <> 'VARCHAR' OR sym = '' THEN 'bad_symbol'
            WHEN x_price IS NULL OR NOT isfinite(x_price) THEN 'bad_price'
            WHEN x_qty IS NULL OR NOT isfinite(x_qty) THEN 'bad_quantity'
            WHEN x_ts IS NULL THEN 'bad_timestamp'
        END AS reason
    FROM typed
),
trades AS (
    SELECT topic, "partition", "offset", arrival, symbol, price, quantity, ts, trade_id
    FROM parsed
    WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY trade_id,
            CASE WHEN trade_id IS NULL THEN topic END,
            CASE WHEN trade_id IS NULL THEN "partition" END,
            CASE WHEN trade_id IS NULL THEN "offset" END
        ORDER BY arrival, "offset", topic, "partition") = 1
),
flagged AS (
    SELECT *, coalesce(ts < watermark, false) AS is_late
    FROM (
        SELECT *, max(ts) OVER (
            PARTITION BY symbol ORDER BY arrival, "offset", topic, "partition"
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark
        FROM trades
    )
),
minute_candles AS (
    SELECT symbol, '1m' AS "interval",
        time_bucket(INTERVAL 1 MINUTE, ts) AS open_time,
        time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 59999 MILLISECOND AS close_time,
        first(price ORDER BY ts, arrival, "offset", topic, "partition") AS open,
        max(price) AS high, min(price) AS low,
        first(price ORDER BY ts DESC, arrival, "offset", topic, "partition") AS close,
        sum(quantity) AS volume, count(*) AS trade_count
    FROM flagged
    WHERE NOT is_late
    GROUP BY symbol, time_bucket(INTERVAL 1 MINUTE, ts)
)
