"""Recorded answers of the exchange's REST interface as lake rows, and how they compare with what landed.

Every record of a usable answer becomes a map from field to text: a trade or a ticker by its keys, a candle by ``_1`` to ``_12``.  The lake
column of the same name gives the type to read each text as.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructField

from tickvault import schemas

#: The field that names a record within its symbol; the others have one record a symbol.
RECORD_KEYS = {"trades": "id", "klines": "_1", "ticker_24h": None, "symbol_info": None}
#: A page as it was asked for.
PAGE = ["run_id", "endpoint", "symbol", "range_start", "range_end"]
_SHAPES = {"trades": "array<map<string,string>>", "klines": "array<array<string>>"}


def _one_value(body: Column) -> Column:
    """Whether a text is one whole JSON value.

    The parser stops after the first value, so the text is read as the first item of a list whose second item must be ours.
    """
    items = F.try_parse_json(F.concat(F.lit("["), body, F.lit(', "end"]')))
    return F.coalesce(F.try_variant_get(items, "$[1]", "string") == F.lit("end"), F.lit(False))


def with_reason(responses: DataFrame) -> DataFrame:
    """Responses with the ``reason`` why one cannot be used; NULL for usable ones."""
    return responses.withColumn(
        "reason", F.when(F.col("status").isNull(), F.lit("no answer")).when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status").cast("string")))
        .when(~_one_value(F.col("body")), F.lit("incomplete body"))
        .when(F.col("symbol").isNull() & (F.col("endpoint") != "all_tickers"), F.lit("no symbol")))


def lost_pages(judged: DataFrame) -> DataFrame:
    """Pages that were asked for and never answered usably, with the attempts made and the last one's reason."""
    pages = judged.groupBy(*PAGE).agg(F.count("*").alias("attempts"), F.count_if(F.col("reason").isNull()).alias("_usable"),
                                      F.max_by("reason", "request_id").alias("reason"))
    return pages.where("_usable = 0").drop("_usable")


def _value(field: StructField) -> Column:
    text = F.col("record")[field.name]
    if isinstance(field.dataType, StringType):
        return text
    return F.from_json(text, field.dataType) if isinstance(field.dataType, ArrayType) else text.try_cast(field.dataType)


def exchange_fields(table: str) -> list[StructField]:
    """The fields that the exchange fills in a lake dataset."""
    lake = {name for name, _ in schemas.LAKE_COLUMNS}
    return [f for f in schemas.RAW[table].fields if f.name not in lake]


def served_records(judged: DataFrame, table: str) -> DataFrame:
    """The records of one endpoint: the lake's exchange fields, run_id, requested_at and the record as a map.

    Records outside the range asked for, or without a key, are left out.  One served more than once in a run counts as in its earliest request.
    The symbol is the one asked for.
    """
    usable = judged.where((F.col("endpoint") == table) & F.col("reason").isNull())
    if table in _SHAPES:
        opened = usable.where(F.ltrim("body").startswith("[")).select("*", F.posexplode(F.from_json("body", _SHAPES[table])).alias("place", "record"))
        if table == "klines":
            opened = opened.withColumn("record", F.map_from_entries(F.transform(
                "record", lambda item, i: F.struct(F.concat(F.lit("_"), (i + 1).cast("string")), item))))
    else:
        opened = usable.where(F.ltrim("body").startswith("{")).select("*", F.lit(0).alias("place"), F.from_json("body", "map<string,string>").alias("record"))
    keys = ["run_id", "symbol"]
    if name := RECORD_KEYS[table]:
        key = F.col("record")[name].try_cast("bigint")
        inside = (key >= F.coalesce("range_start", key)) & (key <= F.coalesce("range_end", key))
        opened, keys = opened.withColumn("key", key).where(inside), [*keys, "key"]
    first = opened.groupBy(*keys).agg(F.min_by(F.struct("requested_at", "record"), F.struct("request_id", "place")).alias("r"))
    return first.select("run_id", "symbol", "r.*").select(
        "run_id", "requested_at", "record", *["symbol" if f.name == "symbol" else _value(f).alias(f.name) for f in exchange_fields(table)])


def _comparable(c: Column, kind: DataType) -> Column:
    """Maps as sorted entries, so that the order of keys does not count."""
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, MapType):
        return F.transform(c, lambda item: F.array_sort(F.map_entries(item)))
    return c


def reconcile(judged: DataFrame, landed: DataFrame, table: str) -> DataFrame:
    """Per run and symbol, how many records of one dataset were served, landed, lost, never served, and landed differently.

    Only runs with recorded responses count.  A field is compared if the response has it.
    """
    key = RECORD_KEYS[table]
    keys = ["run_id", "symbol", *([key] if key else [])]
    fields = [f for f in exchange_fields(table) if f.name not in keys]
    # A metadata or ticker answer also names its symbol, which must be the one it landed under.
    named = F.map_contains_key("record", "symbol") & ~F.col("record")["symbol"].eqNullSafe(F.col("symbol"))
    served = served_records(judged, table).select(
        *keys, F.struct("record", named.alias("_misnamed"), *[_comparable(F.col(f.name), f.dataType).alias(f.name) for f in fields]).alias("s"))
    runs = judged.select("run_id").distinct()
    kept = landed.join(F.broadcast(runs), "run_id", "left_semi").select(
        *keys, F.struct(*[_comparable(F.col(f.name), f.dataType).alias(f.name) for f in fields]).alias("l"))
    kept = kept.where(F.col(key).isNotNull()) if key else kept
    both = served.join(kept.where("symbol IS NOT NULL").dropDuplicates(keys), keys, "full")
    differs = F.col("s._misnamed")
    for f in fields:
        differs |= F.map_contains_key("s.record", f.name) & ~F.col(f"s.{f.name}").eqNullSafe(F.col(f"l.{f.name}"))
    s, n = F.col("s").isNotNull(), F.col("l").isNotNull()
    return both.groupBy("run_id", F.lit(table).alias("dataset"), "symbol").agg(
        F.count_if(s).alias("served"), F.count_if(n).alias("landed"), F.count_if(s & ~n).alias("missing"), F.count_if(~s & n).alias("unserved"),
        F.count_if(s & n & differs).alias("differing"))
