"""Trading rules ("filters") of symbol snapshots.

A snapshot's ``filters`` is a list of string maps, each tagged by
``filterType``.  The nine known rule types become typed tables; unknown tags are
kept by :func:`explode_trading_rules`.  The typed tables and the rule index are
plain projections over the versioned snapshots (array higher-order functions
pick the first element with a tag), so they need no explode and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions.parsing import parse_bool_text, parse_decimal, parse_int_text

# The nine rule tags the exchange documents, in the order the rule index lists them.
RULE_TAGS = [
    "PRICE_FILTER",
    "LOT_SIZE",
    "ICEBERG_PARTS",
    "MARKET_LOT_SIZE",
    "TRAILING_DELTA",
    "PERCENT_PRICE_BY_SIDE",
    "NOTIONAL",
    "MAX_NUM_ORDERS",
    "MAX_NUM_ALGO_ORDERS",
]


@dataclass(frozen=True)
class RuleSpec:
    tag: str
    table: str
    fields: tuple[tuple[str, str, str], ...]  # (raw key, column, kind: dec|int|bool)


RULES = {
    "price_filter": RuleSpec("PRICE_FILTER", "price_filter_detail", (
        ("minPrice", "min_price", "dec"), ("maxPrice", "max_price", "dec"), ("tickSize", "tick_size", "dec"))),
    "lot_size": RuleSpec("LOT_SIZE", "lot_size_detail", (
        ("minQty", "min_qty", "dec"), ("maxQty", "max_qty", "dec"), ("stepSize", "step_size", "dec"))),
    "iceberg_parts": RuleSpec("ICEBERG_PARTS", "iceberg_parts_detail", (("limit", "parts_limit", "int"),)),
    "market_lot_size": RuleSpec("MARKET_LOT_SIZE", "market_lot_size_detail", (
        ("minQty", "min_qty", "dec"), ("maxQty", "max_qty", "dec"), ("stepSize", "step_size", "dec"))),
    "trailing_delta": RuleSpec("TRAILING_DELTA", "trailing_delta_detail", (
        ("minTrailingAboveDelta", "min_trailing_above_delta", "dec"),
        ("maxTrailingAboveDelta", "max_trailing_above_delta", "dec"),
        ("minTrailingBelowDelta", "min_trailing_below_delta", "dec"),
        ("maxTrailingBelowDelta", "max_trailing_below_delta", "dec"))),
    "percent_price_by_side": RuleSpec("PERCENT_PRICE_BY_SIDE", "percent_price_by_side_detail", (
        ("bidMultiplierUp", "bid_multiplier_up", "dec"), ("bidMultiplierDown", "bid_multiplier_down", "dec"),
        ("askMultiplierUp", "ask_multiplier_up", "dec"), ("askMultiplierDown", "ask_multiplier_down", "dec"),
        ("avgPriceMins", "avg_price_mins", "dec"))),
    "notional": RuleSpec("NOTIONAL", "notional_detail", (
        ("minNotional", "min_notional", "dec"), ("applyMinToMarket", "apply_min_to_market", "bool"),
        ("maxNotional", "max_notional", "dec"), ("applyMaxToMarket", "apply_max_to_market", "bool"),
        ("avgPriceMins", "avg_price_mins", "dec"))),
    "max_num_orders": RuleSpec("MAX_NUM_ORDERS", "max_num_orders_detail", (("maxNumOrders", "max_num_orders", "int"),)),
    "max_num_algo_orders": RuleSpec("MAX_NUM_ALGO_ORDERS", "max_num_algo_orders_detail", (
        ("maxNumAlgoOrders", "max_num_algo_orders", "int"),)),
}

_PARSERS = {"dec": parse_decimal, "int": parse_int_text, "bool": parse_bool_text}


def first_rule(tag: str, filters: str = "filters") -> Column:
    """The first element of the rule list tagged exactly ``tag``, or NULL."""
    return F.get(F.filter(F.col(filters), lambda m: m.getItem("filterType") == F.lit(tag)), 0)


def rule_table(versioned: DataFrame, name: str) -> DataFrame:
    """Typed rows of one rule type: one per snapshot that has it."""
    spec = RULES[name]
    return (
        versioned.select("symbol", "version", first_rule(spec.tag).alias("_rule"))
        .where(F.col("_rule").isNotNull())
        .select(
            "symbol",
            "version",
            *[_PARSERS[kind](F.col("_rule").getItem(key)).alias(col) for key, col, kind in spec.fields],
        )
    )


def explode_trading_rules(versioned: DataFrame) -> DataFrame:
    """One row per rule element: position, tag (NULL if absent) and its other entries."""
    return versioned.select("symbol", "version", F.posexplode("filters").alias("position", "_m")).select(
        "symbol",
        "version",
        F.col("position").cast("int").alias("position"),
        F.col("_m").getItem("filterType").alias("filter_type"),
        F.map_filter("_m", lambda k, v: k != F.lit("filterType")).alias("fields"),
    )


def rule_index(versioned: DataFrame) -> DataFrame:
    """Per snapshot, the 0-based position of each known rule's first element, or NULL."""
    tags = F.transform(F.col("filters"), lambda m: m.getItem("filterType"))
    cols = []
    for tag in RULE_TAGS:
        pos = F.array_position(tags, F.lit(tag))
        cols.append(F.when(pos > 0, (pos - 1).cast("int")).alias(tag.lower()))
    return versioned.select("symbol", "version", *cols)
