"""Landing recorded exchange responses in a lake."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.operators import responses as ops
from tickvault.session import stored
from tickvault.sinks import lake as sink
from tickvault.sources.lake import dataset_path, read_lake


def _append_new(spark: SparkSession, rows: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose keys the table at ``path`` does not hold."""
    rows.limit(0).write.mode("append").parquet(path)
    held = spark.read.schema(rows.schema).parquet(path).select([F.col(k).alias(f"_{k}") for k in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    rows.join(held, same, "left_anti").write.mode("append").parquet(path)


def land_responses(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """Append what ``responses`` hold to the lake at ``root`` and return its trades.

    All runs land together, each under its own run date, which is when its first request was made.  Unusable responses go to
    ``unusable_responses`` with their reason, and pages that no usable response answered to ``lost_pages``.  Landing the same
    responses again adds nothing.
    """
    judged = ops.with_reason(responses)
    requests = stored(judged.drop("body"), "requests")  # judged once, without the long bodies
    started = F.broadcast(requests.groupBy("run_id").agg(F.min("requested_at").alias("started_at")))  # one row a run

    def land(table: str) -> None:
        rows = ops.served_records(judged, table).join(started, "run_id")
        dated = [F.date_format("started_at", form).alias(name) for name, form in (("year", "yyyy"), ("month", "MM"), ("day", "dd"))]
        sink.append_rows(spark, rows.select("*", *dated, F.col("requested_at").alias("ingested_at")), root, table)

    with ThreadPoolExecutor(max_workers=len(ops.RECORD_KEYS)) as pool:
        for done in [pool.submit(land, table) for table in ops.RECORD_KEYS]:
            done.result()
    unusable = requests.where("reason IS NOT NULL").select("request_id", *ops.PAGE, "attempt", "requested_at", "status", "reason")
    _append_new(spark, unusable, dataset_path(root, "unusable_responses"), ["request_id"])
    _append_new(spark, ops.lost_pages(requests), dataset_path(root, "lost_pages"), ops.PAGE)
    return read_lake(spark, root, "trades")
