"""Streaming results kept current by folding signed changes into aggregates.

Each micro-batch updates the latest row of the subscriptions it holds and adds
the changes, aggregated to a few rows per key, to the previous batch's sums.
Latest rows, sums and the published result go to a new folder, recorded in a
log entry of the batch that names all current folders.  A batch replayed after
a restart starts again from the previous batch's entry, so every row is counted
exactly once, and no folder is ever overwritten.  Money is summed as a decimal
so that a retraction cancels its insertion exactly.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators.lifetable import life_table_from_counts, with_anchor_rows
from churnscope.plans.curves import LIFE_TABLE_SQL
from churnscope.plans.inputs import CURRENT_CTE
from churnscope.session import new_work_dir
from churnscope.sources import SUBSCRIPTION_SCHEMA
from churnscope.streaming.latest import (
    CHANGED_SCHEMA,
    EPOCH,
    LATEST_SCHEMA,
    bucket_of,
    newest_rows,
    prepared_rows,
    signed_changes,
    upsert_latest,
)

MONEY = "decimal(20,4)"

#: Parts that the latest rows are stored in.  A batch rewrites the parts it
#: touches; raise it for streams over many subscriptions with small batches.
BUCKETS = 16

LOG_SCHEMA = "batch LONG, path STRING, buckets ARRAY<STRING>"


class SignedAggregate:
    """A keyed sum table updated from signed changes, one version per batch."""

    def __init__(
        self,
        root: str,
        keys: Sequence[str],
        measures: dict[str, Column],
        publish: Callable[[DataFrame], DataFrame],
        rows: Column | None = None,
    ):
        self.root = root
        self.keys = list(keys)
        self.measures = measures
        self.publish = publish
        self.rows = rows

    def _log(self, batch: int | str) -> str:
        return os.path.join(self.root, "_log", f"{batch:08d}" if isinstance(batch, int) else batch)

    def _upsert(self, rows: DataFrame, buckets: list[str | None], folder: str) -> list[str | None]:
        """Writes the touched buckets anew and returns where each one lies."""
        spark = rows.sparkSession
        newest = newest_rows(rows).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = [r[0] for r in newest.select(bucket_of(len(buckets))).distinct().collect()]
            paths = [buckets[k] for k in touched if buckets[k]]
            reader = spark.read.schema(LATEST_SCHEMA)
            stored = reader.parquet(*paths) if paths else spark.createDataFrame([], LATEST_SCHEMA)
            latest = upsert_latest(stored, newest).withColumn("bucket", bucket_of(len(buckets)))
            latest.repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(folder)
        finally:
            newest.unpersist()
        return [os.path.join(folder, f"bucket={k}") if k in touched else path for k, path in enumerate(buckets)]

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        earlier = spark.read.schema(LOG_SCHEMA).json(self._log(batch_id - 1)).first() if batch_id else None
        folder = os.path.join(self.root, "batches", f"{batch_id:08d}-{uuid.uuid4().hex[:8]}")
        latest = os.path.join(folder, "latest")
        buckets = self._upsert(rows, earlier["buckets"] if earlier else [None] * BUCKETS, latest)
        changes = signed_changes(spark.read.schema(CHANGED_SCHEMA).parquet(latest))
        selected = changes if self.rows is None else changes.filter(self.rows)
        delta = selected.groupBy(*self.keys).agg(*[expr.alias(name) for name, expr in self.measures.items()])
        if earlier:
            previous = spark.read.parquet(os.path.join(earlier["path"], "sums"))
            delta = previous.unionByName(delta).groupBy(*self.keys).agg(
                *[F.sum(name).alias(name) for name in self.measures]
            )
        nonzero = " OR ".join(f"{name} <> 0" for name in self.measures)
        delta.filter(nonzero).coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, "sums"))
        stored = spark.read.parquet(os.path.join(folder, "sums"))
        self.publish(stored).write.mode("errorifexists").parquet(os.path.join(folder, "published"))
        entry = spark.createDataFrame([(batch_id, folder, buckets)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").json(self._log(batch_id))

    def latest(self, spark: SparkSession) -> DataFrame:
        """The most recently published result."""
        newest = spark.read.schema(LOG_SCHEMA).json(self._log("*")).orderBy(F.desc("batch")).first()
        return spark.read.parquet(os.path.join(newest["path"], "published"))


def run(
    spark: SparkSession,
    source: str,
    aggregate: SignedAggregate,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Stream extract files under ``source`` (a folder or file path, or a glob)
    through ``aggregate``; with ``available_now`` process what is there and
    stop.  The checkpoint lives under the aggregate's root, so calling again
    with the same root resumes where the last run stopped."""
    reader = spark.readStream.schema(SUBSCRIPTION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # A file source takes folders and patterns; with its last character in
    # brackets, a pattern matches one name, be it a file or a folder.
    name = source.rstrip("/")
    pattern = source if any(ch in source for ch in "*?[") else f"{name[:-1]}[{name[-1]}]"
    writer = (
        prepared_rows(reader.parquet(pattern))
        .writeStream.foreachBatch(aggregate)
        .option("checkpointLocation", os.path.join(aggregate.root, "_checkpoint"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _signed(flag: Column | None = None) -> Column:
    one = F.col("sign") if flag is None else F.when(flag, F.col("sign")).otherwise(0)
    return F.sum(one).cast("long")


def life_table_aggregate(root: str) -> SignedAggregate:
    """Counts per tenure of eligible subscriptions, published as a life table."""

    def publish(sums: DataFrame) -> DataFrame:
        counts = sums.select("tenure", "n_subs", "n_stopped")
        return life_table_from_counts(with_anchor_rows(counts))

    return SignedAggregate(
        root,
        ["tenure"],
        {"n_subs": _signed(), "n_stopped": _signed(F.col("stopped"))},
        publish,
        rows=F.col("eligible"),
    )


def daily_stops_aggregate(root: str) -> SignedAggregate:
    """Stops and lost monthly fees per stop day and stop type."""

    def publish(sums: DataFrame) -> DataFrame:
        return sums.filter(F.col("n_stops") != 0).select(
            F.date_add(F.lit(EPOCH), F.col("stop_day")).alias("stop_date"),
            "stop_type",
            "n_stops",
            F.when(F.col("n_fees") > 0, F.col("fees").cast("double")).alias("revenue_lost"),
        )

    fee = F.col("monthly_fee").cast(MONEY)
    return SignedAggregate(
        root,
        ["stop_day", "stop_type"],
        {
            "n_stops": _signed(),
            "n_fees": _signed(F.col("monthly_fee").isNotNull()),
            "fees": F.sum(F.col("sign") * F.coalesce(fee, F.lit(0).cast(MONEY))).cast(MONEY),
        },
        publish,
        rows=F.col("stopped") & F.col("stop_day").isNotNull(),
    )


def active_base_aggregate(root: str) -> SignedAggregate:
    """Active and stopped subscriptions and active fees per market and channel."""

    def publish(sums: DataFrame) -> DataFrame:
        return sums.select(
            "market",
            "channel",
            "n_active",
            "n_stopped",
            F.when(F.col("n_active_fees") > 0, F.col("active_fees").cast("double")).alias("active_fees"),
        )

    active = ~F.col("stopped")
    fee = F.when(active, F.col("monthly_fee")).cast(MONEY)
    return SignedAggregate(
        root,
        ["market", "channel"],
        {
            "n_active": _signed(active),
            "n_stopped": _signed(F.col("stopped")),
            "n_active_fees": _signed(active & F.col("monthly_fee").isNotNull()),
            "active_fees": F.sum(F.col("sign") * F.coalesce(fee, F.lit(0).cast(MONEY))).cast(MONEY),
        },
        publish,
    )


def _stream_table(spark: SparkSession, data_dir: str, root: str | None, purpose: str, build, max_files) -> DataFrame:
    aggregate = build(root or new_work_dir(spark, purpose))
    run(spark, os.path.join(data_dir, "subscriptions.parquet"), aggregate, max_files)
    return aggregate.latest(spark)


def streaming_life_table(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the extract and return the life table published after the last batch."""
    return _stream_table(spark, data_dir, root, "stream-life-table", life_table_aggregate, max_files_per_trigger)


def streaming_daily_stops(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the extract and return stops per stop day and type after the last batch."""
    return _stream_table(spark, data_dir, root, "stream-daily-stops", daily_stops_aggregate, max_files_per_trigger)


def streaming_active_base(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the extract and return active counts per market and channel after the last batch."""
    return _stream_table(spark, data_dir, root, "stream-active-base", active_base_aggregate, max_files_per_trigger)


#: After the whole extract has streamed in, each result equals its batch
#: counterpart over the current state.
STREAMING_LIFE_TABLE_SQL = LIFE_TABLE_SQL

STREAMING_DAILY_STOPS_SQL = f"""WITH {CURRENT_CTE}
SELECT stop_date, upper(trim(stop_type)) AS stop_type, count(*) AS n_stops, sum(monthly_fee) AS revenue_lost
FROM cur WHERE coalesce(trim(stop_type), '') <> '' AND stop_date IS NOT NULL GROUP BY ALL"""

STREAMING_ACTIVE_BASE_SQL = f"""WITH {CURRENT_CTE}
SELECT upper(trim(market)) AS market, upper(trim(channel)) AS channel,
       count(*) FILTER (WHERE coalesce(trim(stop_type), '') = '') AS n_active,
       count(*) FILTER (WHERE coalesce(trim(stop_type), '') <> '') AS n_stopped,
       sum(monthly_fee) FILTER (WHERE coalesce(trim(stop_type), '') = '') AS active_fees
FROM cur GROUP BY ALL"""
