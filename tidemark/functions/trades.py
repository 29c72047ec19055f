"""Validation and typing of trade records carried as JSON in a record log.

A trade value is a UTF-8 JSON object with `symbol`, `price`, `quantity` and
`timestamp`, and optionally `trade_id`.  Producers are sloppy: numbers arrive
as JSON numbers or as quoted strings, timestamps carry `Z`, an offset or none.

The value is parsed once with `from_json` against a declared schema, with
strict JSON options (no single quotes, no NaN tokens) and a corrupt-record
column for text that is not one JSON object.  Numbers and timestamps are read
as text, which keeps both quoted and bare numbers; the symbol is read as a
VARIANT so its JSON type can be checked.  Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reasons, in the order they are checked; the first that applies is reported.
REASONS = ["not_json", "missing_field", "bad_symbol", "bad_price", "bad_quantity", "bad_timestamp"]

REQUIRED_FIELDS = ["symbol", "price", "quantity", "timestamp"]

# A decimal number with an optional sign, fraction and exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An ISO 8601 date-time: date, 'T', time with optional seconds and fraction,
# then optionally 'Z' or an offset as +hh, +hhmm or +hh:mm.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
HAS_OFFSET = r"T.*(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}
# The value is read as the only element of a list, so that text or a second object after the first is an error.
VALUE_SCHEMA = ("one array<struct<symbol:variant,price:string,quantity:string,timestamp:string,trade_id:string>>, "
                "_corrupt string")


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _number(text: Column) -> Column:
    """Decimal text (from a JSON number or string) to a finite double, else null."""
    x = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.when(_finite(x), x)


def parse_iso_instant(text: Column) -> Column:
    """ISO 8601 date-time text to a timestamp; text without an offset is UTC.

    The offset is made explicit before the cast, so the result does not depend
    on the session time zone.  Anything not ISO shaped, or not a real date,
    gives null.
    """
    text = F.translate(text, ",", ".")
    explicit = F.when(text.rlike(HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME), explicit.try_cast("timestamp"))


PARSED_FIELDS = ["symbol", "price", "quantity", "ts", "trade_id", "reason"]


def _typed(j: Column) -> Column:
    sym = j["symbol"]
    return F.struct(
        j.isNull().alias("not_json"),
        (
            (sym.isNull() | F.is_variant_null(sym))
            | j["price"].isNull() | j["quantity"].isNull() | j["timestamp"].isNull()
        ).alias("missing"),
        F.when(F.schema_of_variant(sym) == "STRING", F.try_variant_get(sym, "$", "string")).alias("symbol"),
        _number(j["price"]).alias("price"),
        _number(j["quantity"]).alias("quantity"),
        parse_iso_instant(j["timestamp"]).alias("ts"),
        j["trade_id"].alias("trade_id"),
    )


def _with_reason(c: Column) -> Column:
    reason = (
        F.when(c["not_json"], F.lit("not_json"))
        .when(c["missing"], F.lit("missing_field"))
        .when(c["symbol"].isNull() | (c["symbol"] == ""), F.lit("bad_symbol"))
        .when(c["price"].isNull(), F.lit("bad_price"))
        .when(c["quantity"].isNull(), F.lit("bad_quantity"))
        .when(c["ts"].isNull(), F.lit("bad_timestamp"))
    )
    return F.struct(
        c["symbol"].alias("symbol"), c["price"].alias("price"), c["quantity"].alias("quantity"),
        c["ts"].alias("ts"), c["trade_id"].alias("trade_id"), reason.alias("reason"),
    )


def parse_trades(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Parse the trade JSON in column `value` into typed columns next to `keep`.

    Adds symbol, price, quantity, ts, trade_id and `reason`, which is null for
    a valid trade and otherwise the first failing check of `REASONS`.

    The stages are separate projections, so the JSON is parsed once per row
    and each check runs in generated code.  The last stage emits the row
    through `inline`: filters on the parsed columns then stay above it
    instead of being pushed down into the parse, which would repeat it.
    """
    keep = list(keep if keep is not None else [c for c in df.columns if c != value])
    text = F.col(value).cast("string")
    listed = F.concat(F.lit('{"one":['), text, F.lit("]}"))
    s1 = df.select(*keep, F.when(F.is_valid_utf8(text), F.from_json(listed, VALUE_SCHEMA, JSON_OPTIONS)).alias("_w"))
    single = F.col("_w._corrupt").isNull() & (F.size("_w.one") == 1)
    s1 = s1.select(*keep, F.when(single, F.col("_w.one")[0]).alias("_j"))
    s2 = s1.select(*keep, _typed(F.col("_j")).alias("_c"))
    return s2.select(*keep, F.inline(F.array(_with_reason(F.col("_c")))))
