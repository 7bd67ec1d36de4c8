"""Prepares the documents of a corpus for training: a list of stages, each judging what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.bpe import default_vocabulary, encode_documents
from tickvault.llm.exact_copies import exact_copies
from tickvault.llm.frames import read_table, stored
from tickvault.llm.similar_documents import similar_documents
from tickvault.llm.source_mix import mix_sources
from tickvault.llm.toxicity import score_toxicity


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose doc_id is in ``dropped``; rows without an id stay."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the toxicity model, learned from ``labels``, does not reject."""
    return _without(docs, score_toxicity(docs, read_table(spark, root, "labels")).where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return _without(docs, exact_copies(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80 % similar."""
    return _without(docs, similar_documents(docs, words=5, percent=80).where("NOT kept"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the mix of sources takes, each as often as it takes it.  Documents without words stay once."""
    taken = mix_sources(docs).dropDuplicates(["doc_id"]).select(
        F.col("doc_id").alias("of"), F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(1).cast("int").alias("times"))
    many = docs.join(taken.where("times > 0"), docs["doc_id"].eqNullSafe(F.col("of")))
    return many.withColumn("nth", F.explode(F.sequence(F.lit(1), "times"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document, with digests of the ids and of the text decoded from them."""
    return encode_documents(docs, default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("token ids", encode),
]


def one_row_an_id(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each doc_id, by which the stages tell rows apart; rows without one are left out.

    Tables that are like this already, as they should be, are returned as they are.
    """
    odd = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL")
    return docs if odd.isEmpty() else docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; what a stage returns is stored and read again by the next.

    Of rows that share a doc_id one counts, and rows without an id are left out.  Null texts count as empty: the copies stage keeps one
    of them.  Of equal texts the one with the largest id stays, of near copies the one with the smallest.  An empty table gives no rows.
    """
    docs = one_row_an_id(read_table(spark, root, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
