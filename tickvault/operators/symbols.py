"""Symbol identity, snapshot history and rule checks.

Symbol ids are assigned once, in listing order, and never change; the ids a run
logs in its manifest are positions in that run's listing and drift between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.operators.rules import _PARSERS, RULES, first_rule


def run_order(symbol_info: DataFrame) -> DataFrame:
    """(run_id, first_landed): runs ordered by their earliest metadata row."""
    return symbol_info.groupBy("run_id").agg(F.min("ingested_at").alias("first_landed"))


def assign_symbol_ids(symbol_info: DataFrame) -> DataFrame:
    """Stable ids: symbols numbered from 0 by the first run that lists them, then symbol.

    Equivalent to numbering each run's new symbols after all earlier ids.  The
    final numbering is a window over the symbol dimension (one row per symbol).
    """
    runs = run_order(symbol_info)
    listed = symbol_info.where(F.col("symbol").isNotNull()).select("run_id", "symbol").distinct()
    first = (
        listed.join(runs, "run_id")
        .groupBy("symbol")
        .agg(F.min(F.struct("first_landed", "run_id")).alias("_f"))
        .select("symbol", F.col("_f.first_landed").alias("first_landed"), F.col("_f.run_id").alias("first_run_id"))
    )
    w = Window.orderBy("first_landed", "first_run_id", "symbol")
    return first.select(
        "symbol",
        (F.row_number().over(w) - 1).cast("bigint").alias("symbol_id"),
        "first_run_id",
    )


def attach_symbol_id(trades: DataFrame, ids: DataFrame) -> DataFrame:
    """Distinct traded symbols with their stable id (NULL when never listed) and distinct trade ids."""
    counts = trades.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.count_distinct("id").cast("bigint").alias("n_trades")
    )
    return counts.join(ids.select("symbol", "symbol_id"), "symbol", "left").select("symbol", "symbol_id", "n_trades")


def manifest_id_drift(run_log: DataFrame, ids: DataFrame) -> DataFrame:
    """Symbols whose logged manifest id changed between runs, with their stable id."""
    logged = run_log.select("run_id", "symbol", "symbol_id").distinct()
    per_symbol = logged.groupBy("symbol").agg(
        F.count_distinct("run_id").cast("bigint").alias("n_runs"),
        F.array_sort(F.collect_set("symbol_id")).alias("logged_ids"),
    )
    return (
        per_symbol.where(F.size("logged_ids") > 1)
        .join(ids.select("symbol", F.col("symbol_id").alias("stable_id")), "symbol", "left")
        .select("symbol", "n_runs", "logged_ids", "stable_id")
    )


def latest_run_symbols(run_log: DataFrame) -> DataFrame:
    """The symbols logged by the latest finished run (greatest finished_at, then run_id)."""
    latest = (
        run_log.where(F.col("finished_at").isNotNull())
        .agg(F.max(F.struct("finished_at", "run_id")).alias("_m"))
        .select(F.col("_m.run_id").alias("run_id"))
    )
    return (
        run_log.join(latest, "run_id")
        .select("run_id", "symbol_id", "symbol")
        .distinct()
    )


def select_symbols(symbol_info: DataFrame, run_id: str, n: int) -> DataFrame:
    """The run's listing: its distinct symbols, the first ``n`` in binary order, ranked 1..n.

    ``orderBy().limit(n)`` plans as a top-k: each task keeps ``n`` rows.
    """
    listed = symbol_info.where((F.col("run_id") == F.lit(run_id)) & F.col("symbol").isNotNull())
    top = listed.select("symbol").distinct().orderBy("symbol").limit(n)
    return top.select("symbol", F.row_number().over(Window.orderBy("symbol")).cast("int").alias("rank"))


def _as_set(c: Column) -> Column:
    return F.array_sort(F.array_distinct(c))


def _rule_triples(filters: Column) -> Column:
    triples = F.transform(
        filters,
        lambda m: F.transform(
            F.map_entries(m),
            lambda e: F.struct(m.getItem("filterType").alias("t"), e["key"].alias("k"), e["value"].alias("v")),
        ),
    )
    return _as_set(F.flatten(triples))


def symbol_info_changes(versioned: DataFrame) -> DataFrame:
    """Per snapshot after a symbol's first, the raw columns that differ from the previous version.

    Lists compare as sets; rules compare as sets of (tag, key, value) triples.
    Each symbol has one snapshot per run, so the window per symbol is small.
    """
    skip = {"symbol", "year", "month", "day", "run_id", "ingested_at", "version"}
    compared = sorted(c for c in versioned.columns if c not in skip)
    types = dict(versioned.dtypes)

    def normal(c: str) -> Column:
        if c == "filters":
            return _rule_triples(F.col(c))
        if types[c].startswith("array"):
            return _as_set(F.col(c))
        return F.col(c)

    w = Window.partitionBy("symbol").orderBy("version")
    norm = versioned.select("symbol", "version", *[normal(c).alias(c) for c in compared])
    prev = norm.select(
        "symbol", "version", *[F.col(c).alias(f"_c_{c}") for c in compared],
        *[F.lag(c).over(w).alias(f"_p_{c}") for c in compared],
        F.lag("version").over(w).alias("_p_version"),
    ).where(F.col("_p_version").isNotNull())
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"_c_{c}").eqNullSafe(F.col(f"_p_{c}")), F.lit(c)) for c in compared])
    )
    return prev.select("symbol", "version", changed.alias("changed")).where(F.size("changed") > 0)


def current_symbol_info(versioned: DataFrame) -> DataFrame:
    """Each symbol's newest snapshot with its rule count."""
    latest = versioned.select(
        "symbol", "version", "run_id", "status", F.col("baseAsset").alias("base_asset"),
        F.col("quoteAsset").alias("quote_asset"), F.col("isSpotTradingAllowed").alias("is_spot_trading_allowed"),
        F.coalesce(F.size("filters"), F.lit(0)).cast("int").alias("n_rules"),
    )
    keep = [c for c in latest.columns if c not in ("symbol", "version")]
    return (
        latest.groupBy("symbol")
        .agg(F.max(F.struct("version", *keep)).alias("_m"))
        .select("symbol", F.col("_m.version").alias("version"), *[F.col(f"_m.{c}").alias(c) for c in keep])
    )


def _rule_values(versioned: DataFrame) -> DataFrame:
    """Price, lot-size and notional rule values of each (symbol, run_id) snapshot."""
    cols = []
    for name in ("price_filter", "lot_size", "notional"):
        spec = RULES[name]
        rule = first_rule(spec.tag)
        for key, col, kind in spec.fields:
            if col in ("min_price", "max_price", "tick_size", "min_qty", "max_qty", "step_size", "min_notional"):
                cols.append(_PARSERS[kind](rule.getItem(key)).alias(col))
    return versioned.select("symbol", "run_id", *cols)


def trade_rule_check(trades: DataFrame, versioned: DataFrame) -> DataFrame:
    """Trades breaking the price, tick, lot-size, step or minimum-notional rules of their run.

    ``trades`` are typed trades with the kept copy's ``run_id`` (at least
    symbol, trade_id, price, qty); the rules come from the snapshot with the
    same symbol and run.  Comparisons are exact decimal arithmetic for prices
    and quantities below 10^11.
    """
    t = trades
    j = t.join(_rule_values(versioned), ["symbol", "run_id"], "left")
    p, q = F.col("price"), F.col("qty")

    def flag(cond: Column, code: str) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(code))

    # price * quantity < minimum, with the quantity's whole part moved to the right: each product is then exact.
    # What is left on the right is above 10^12 only where it exceeds any price, and so the left.
    price = p.try_cast("decimal(21,10)")
    whole = F.floor(q).try_cast("decimal(11,0)")
    left = price * (q - whole).cast("decimal(11,10)")
    right = F.col("min_notional") - price * whole
    below_min = F.when(right > 0, F.coalesce(left < right.try_cast("decimal(32,20)"), left.isNotNull()))
    checks = [  # in ascending code order, so the array needs no sort
        flag(below_min, "min_notional"),
        flag((p < F.col("min_price")) | ((F.col("max_price") > 0) & (p > F.col("max_price"))), "price_range"),
        flag((q < F.col("min_qty")) | (q > F.col("max_qty")), "qty_range"),
        flag((F.col("step_size") > 0) & ((q - F.col("min_qty")) % F.col("step_size") != 0), "step"),
        flag((F.col("tick_size") > 0) & ((p - F.col("min_price")) % F.col("tick_size") != 0), "tick"),
    ]
    violations = F.when(p.isNull() | q.isNull(), F.array(F.lit("unparsable"))).otherwise(
        F.array_compact(F.array(*checks))
    )
    return (
        j.select("symbol", "trade_id", "run_id", violations.alias("violations"))
        .where(F.size("violations") > 0)
    )
