"""Mixing sources of text to target weights with hash thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.llm.frames import WORD, read_table, stored

#: A document's place in its source is a hash of so many bits, refined by so many bits a step.
PLACE_BITS, STEP_BITS = 48, 12
#: Rows of a source are spread over so many keys wherever they meet the source's one row.
SALTS = 32


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Adds the target of every source (source, source_size).

    Sources take ``weights`` in turn, in code point order with null last.  ``share`` times all sizes is divided by
    weight; no target exceeds ``most`` times its source, and what is above goes to the others by
    weight.  Sources fill up in order of size by weight, so the level that the rest reach is the
    largest that any prefix of full sources leaves.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sources.withColumn("weight", F.element_at(cycle, (turn % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    full = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum(limit).over(full), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (weighed.withColumn("level", left / rest)
            .withColumn("level", F.max("level").over(every))
            .select("source", "source_size", F.least(limit, F.col("weight") * F.col("level")).alias("target")))


def _meet(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source's row, a large source spread over many keys."""
    salted = per_source.withColumnRenamed("source", "of").withColumn(
        "salt_of", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.col("place"), F.lit(SALTS)).cast("int")
    return rows.join(salted, F.col("source").eqNullSafe(F.col("of")) & (salt == F.col("salt_of"))).drop("of", "salt_of")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 0, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Returns ``id_col``, size (words of the text; null has none), source_size, target and taken.
    Each document has a hashed place in its source.  Whole rounds of a source are taken
    while they fit its target; of the next round, the documents placed below a threshold.  The threshold comes
    from histograms of words by place: each step refines only the bucket in which the
    target falls.  A larger target keeps all that a smaller one takes, and reruns agree.  Repeated
    rows of one document share a place; a null source is a source of its own; a table without words
    takes nothing.  Other columns are ignored.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 64 - PLACE_BITS)
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"),
                               place.alias("place")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, share, most)
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    # Per source: the words still to take, the bucket they end in, and the words placed before that bucket.
    bounds = stored(targets.withColumn("rounds", rounds.cast("long")), "targets").select(
        "*", (F.col("target") - F.col("rounds") * F.col("source_size")).alias("budget"),
        F.lit(0).cast("long").alias("bucket"), F.lit(0).cast("long").alias("before"), F.lit(0).cast("long").alias("inside"))
    kept = ["source", "source_size", "target", "rounds", "budget"]
    for shift in range(PLACE_BITS - STEP_BITS, -1, -STEP_BITS):
        inside = _meet(sized, bounds).where(F.shiftright("place", shift + STEP_BITS) == F.col("bucket"))
        histogram = (inside.groupBy(*kept, "before", F.shiftright("place", shift).alias("bucket"))
                     .agg(F.sum("size").alias("words")))
        through = F.col("before") + F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        # The first bucket that reaches the budget; each source has one, as the budget is below its size.
        reached = histogram.withColumn("through", through).where("through >= budget")
        first = F.min_by(F.struct("bucket", (F.col("through") - F.col("words")).alias("before"),
                                  F.col("words").alias("inside")), "bucket")
        bounds = reached.groupBy(*kept).agg(first.alias("b")).select(*kept, "b.*")
    # What shares the last bucket goes in if that ends nearer to the budget.
    last = F.when(F.col("before") + F.col("inside") / 2 <= F.col("budget"), F.col("bucket")).otherwise(F.col("bucket") - 1)
    again = F.when((F.col("place") <= last) & (F.col("budget") > 0), 1).otherwise(0)
    return _meet(sized, bounds).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("size") * (F.col("rounds") + again)).cast("long").alias("taken"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all ``documents``."""
    return mix_sources(read_table(spark, root, "documents"))
