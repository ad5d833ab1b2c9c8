"""Jobs that store their results as tables.

Each job computes one of the analyses and writes it as a named table in the
session catalog.  A rerun writes a new version and points the table at it, so
it never duplicates rows and never deletes what an earlier run stored.  The
functions return the stored table.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import compare, quality
from churnscope.operators import value as vl
from churnscope.operators.lifetable import life_table
from churnscope.operators.state import current_state, eligible_subscriptions
from churnscope.plans.curves import LIFE_TABLE_SQL, STRATA, STRATIFIED_LIFE_TABLE_SQL
from churnscope.plans.inputs import ELIGIBLE_CTE, current, eligible
from churnscope.plans.profiles import VALIDATED_CTE
from churnscope.plans.value import CUSTOMER_BASE_REVENUE_SQL, REVENUE_RATES_SQL, VALUE_CTE
from churnscope.session import new_work_dir
from churnscope.sources import (
    SUBSCRIPTION_COLUMNS,
    read_channels,
    read_extract_runs,
    read_markets,
    read_stop_codes,
    read_subscriptions,
)


def write_version(df: DataFrame, table: str) -> str:
    """Write ``df`` to a fresh, uniquely named folder in the database folder
    of ``table`` and return its path.  The table itself is left alone."""
    spark = df.sparkSession
    database, _, name = table.rpartition(".")
    root = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def point_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Make ``table`` read the version stored at ``path``.

    A table with the same columns only changes its location, so readers find
    the old or the new version at any time.  Other columns need a new catalog
    entry; the table is external, so the old entry's files stay.
    """
    new = spark.read.parquet(path)
    same = spark.catalog.tableExists(table) and spark.table(table).dtypes == new.dtypes
    if same:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path, source="parquet")
    return spark.table(table)


def store(df: DataFrame, table: str) -> DataFrame:
    """Store ``df`` as a new version of table ``table``.

    The table changes only after the new version is written in full: a failed
    run leaves it as it was.  Nothing already stored is deleted or overwritten.
    """
    return point_table(df.sparkSession, table, write_version(df, table))


def ingest_subscription_extract(
    spark: SparkSession,
    data_dir: str,
    clean_table: str = "subscriptions_clean",
    quarantine_table: str = "subscriptions_quarantine",
) -> DataFrame:
    """Validate the extract into one normalised current row per subscription.

    The input must match the declared schema (checked on read).  Valid rows go
    to ``clean_table`` and rows with a problem, with the failing check, to
    ``quarantine_table``; both are replaced on every run.  Returns all current
    rows with their ``problem`` (null when valid).
    """
    validated = quality.validate(
        current_state(read_subscriptions(spark, data_dir)),
        read_markets(spark, data_dir),
        read_channels(spark, data_dir),
        read_stop_codes(spark, data_dir),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean_path = write_version(validated.filter(F.col("problem").isNull()).drop("problem"), clean_table)
        quarantine_path = write_version(validated.filter(F.col("problem").isNotNull()), quarantine_table)
    finally:
        validated.unpersist()
    point_table(spark, clean_table, clean_path)
    point_table(spark, quarantine_table, quarantine_path)
    clean = spark.table(clean_table).withColumn("problem", F.lit(None).cast("string"))
    return clean.unionByName(spark.table(quarantine_table))


INGEST_SUBSCRIPTION_EXTRACT_SQL = f"""WITH {VALIDATED_CTE}
SELECT * FROM checked"""


#: Largest number of distinct subscriptions in a batch whose ids are
#: broadcast to every task of a merge (about 8 bytes each).
MERGE_BROADCAST_KEYS = 1_000_000


def merge_batch(
    stored: DataFrame | None, batch: DataFrame, broadcast_keys: int = MERGE_BROADCAST_KEYS, small: bool | None = None
) -> DataFrame:
    """The stored current rows after upserting ``batch``: per customer_id the
    row with the latest ``extracted_at`` of either side, copies kept once.

    Latest-wins is associative, commutative and idempotent, so the result
    does not depend on batch order or boundaries, and replaying a batch
    changes nothing.  When the batch holds at most ``broadcast_keys``
    subscriptions, their ids are broadcast: stored rows of other subscriptions
    pass through a map-side anti join unshuffled, and only the touched
    subscriptions' rows are shuffled with the batch.  Larger batches shuffle
    the stored table with them.  Callers that know the batch's size say
    whether it is ``small``; otherwise a capped count reads its ids first.
    """
    rows = batch.select(*SUBSCRIPTION_COLUMNS)
    if stored is None:
        return current_state(rows)
    stored = stored.select(*SUBSCRIPTION_COLUMNS)
    keys = rows.select("customer_id").distinct()
    if small is None:
        # The size check shuffles only the ids, combined map-side.
        small = keys.limit(broadcast_keys + 1).count() <= broadcast_keys
    if not small:
        return current_state(stored.unionByName(rows))
    touched = F.broadcast(keys)
    untouched = stored.join(touched, "customer_id", "left_anti")
    updated = current_state(stored.join(touched, "customer_id", "left_semi").unionByName(rows))
    return untouched.unionByName(updated)


LOG_SCHEMA = "version INT, batch STRING, path STRING, n_rows LONG, checksum STRING"


def merge_subscription_extracts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: Iterable[str] | None = None,
    batches_per_version: int | None = None,
) -> DataFrame:
    """Upsert the extract's runs (one batch per extract day) into a stored
    table of current subscription rows under ``target``.

    The first run creates the table and the rest are upserted in one further
    version, or ``batches_per_version`` at a time: latest-wins does not depend
    on batch boundaries.  Every version is written to a new, uniquely named
    folder and then committed to a log (a small JSON table, one row per batch,
    one file per version) with each batch's row count and checksum.  A batch
    is skipped only while both are unchanged, so rows that arrive late for a
    day already merged are merged too.  A run stopped between the two steps
    redoes that version on restart into a fresh folder, so no batch is lost or
    doubled and nothing is overwritten.  ``target`` defaults to a new folder
    under the session's checkpoint directory.
    """
    target = target or new_work_dir(spark, "merged-extract")
    log_dir = os.path.join(target, "_log")
    extract = read_subscriptions(spark, data_dir)
    # One row per extract day: a short list, not data.
    content = F.sum(F.xxhash64(*SUBSCRIPTION_COLUMNS).cast("decimal(38,0)")).cast("string")
    days = extract.groupBy(F.to_date("extracted_at").cast("string").alias("batch")).agg(
        F.count(F.lit(1)).alias("n_rows"), content.alias("checksum")
    )
    found = {r["batch"]: (r["n_rows"], r["checksum"]) for r in days.collect()}
    log = sorted(_read_log(spark, log_dir), key=lambda r: r["version"])
    merged = {r["batch"]: (r["n_rows"], r["checksum"]) for r in log}
    latest, version = (log[-1]["path"], log[-1]["version"]) if log else (None, 0)
    wanted = sorted(found) if batches is None else [key for key in dict.fromkeys(batches) if key in found]
    pending = [key for key in wanted if merged.get(key) != found[key]]
    n_merged = sum(n_rows or 0 for n_rows, _ in merged.values())
    while pending:
        n = batches_per_version or (len(pending) if latest else 1)
        keys, pending = pending[:n], pending[n:]
        version += 1
        path = os.path.join(target, f"v{version:05d}-{uuid.uuid4().hex[:8]}")
        stored = spark.read.parquet(latest) if latest else None
        n_batch = sum(found[key][0] for key in keys)
        batch = extract.filter(_on_days(extract, keys))
        merge_batch(stored, batch, small=_is_small(n_batch, n_merged)).write.mode("errorifexists").parquet(path)
        n_merged += n_batch
        entries = spark.createDataFrame([(version, key, path, *found[key]) for key in keys], LOG_SCHEMA)
        entries.coalesce(1).write.mode("append").json(log_dir)
        latest = path
    if latest is None:
        return spark.createDataFrame([], extract.schema)
    return spark.read.parquet(latest)


def _is_small(n_batch: int, n_merged: int, broadcast_keys: int = MERGE_BROADCAST_KEYS) -> bool | None:
    """Whether a batch of ``n_batch`` rows is small for :func:`merge_batch`; None
    if only its ids tell.

    It has no more subscriptions than rows.  A large batch that outnumbers the
    ``n_merged`` rows merged before it is best shuffled with what is stored of
    them, whatever its ids.
    """
    if n_batch <= broadcast_keys:
        return True
    return False if n_batch >= n_merged else None


def _on_days(extract: DataFrame, days: list[str]) -> Column:
    """Whether ``extracted_at`` falls on one of the days, as ranges of the
    stored column, which reach the scan; adjacent days share a range."""
    kind = extract.schema["extracted_at"].dataType
    ranges: list[list[dt.date]] = []
    for day in sorted(map(dt.date.fromisoformat, days)):
        if ranges and ranges[-1][1] == day:
            ranges[-1][1] += dt.timedelta(days=1)
        else:
            ranges.append([day, day + dt.timedelta(days=1)])
    at = F.col("extracted_at")
    within = [(at >= F.lit(str(first)).cast(kind)) & (at < F.lit(str(end)).cast(kind)) for first, end in ranges]
    return reduce(Column.__or__, within)


def _read_log(spark: SparkSession, log_dir: str) -> list:
    try:
        return spark.read.schema(LOG_SCHEMA).json(log_dir).collect()
    except Exception as err:  # the log does not exist before the first batch
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise


MERGE_SUBSCRIPTION_EXTRACTS_SQL = """SELECT DISTINCT s.*
FROM subscriptions s
WHERE s.extracted_at = (SELECT max(x.extracted_at) FROM subscriptions x WHERE x.customer_id = s.customer_id)"""


def withdraw_rows(
    stored: DataFrame, extract: DataFrame, withdrawn: Column, broadcast_keys: int = MERGE_BROADCAST_KEYS
) -> DataFrame:
    """The stored current rows without those that ``withdrawn`` holds for: each
    such subscription returns to its latest other row of ``extract``, or is gone
    if it has none.

    All other stored rows stay where they are.  Up to ``broadcast_keys`` ids are
    broadcast, so that only rows of the subscriptions concerned are shuffled.
    """
    stored, others = stored.select(*SUBSCRIPTION_COLUMNS), extract.select(*SUBSCRIPTION_COLUMNS).filter(~withdrawn)
    gone = stored.filter(withdrawn).select("customer_id")
    if gone.limit(broadcast_keys + 1).count() > broadcast_keys:
        returned = current_state(others).join(gone, "customer_id", "left_semi")
    else:
        returned = current_state(others.join(F.broadcast(gone), "customer_id", "left_semi"))
    return stored.filter(~withdrawn).unionByName(returned)


def rows_of_run(spark: SparkSession, data_dir: str, run_id: int) -> Column:
    """Whether ``extracted_at`` lies within extract run ``run_id``."""
    bounds = [F.col(name).cast("string") for name in ("started_at", "ended_at")]
    found = read_extract_runs(spark, data_dir).filter(F.col("run_id") == run_id).select(*bounds).first()
    if found is None:
        raise ValueError(f"there is no extract run {run_id}")
    kind = read_subscriptions(spark, data_dir).schema["extracted_at"].dataType
    start, end = (F.lit(bound).cast(kind) for bound in found)
    return (F.col("extracted_at") >= start) & (F.col("extracted_at") < end)


def withdraw_extract_run_job(spark: SparkSession, data_dir: str, target: str | None = None, run_id: int = 3) -> DataFrame:
    """Take a faulty extract run back out of the stored table of current
    subscription rows under ``target``.

    Extract days not merged yet are merged first
    (:func:`merge_subscription_extracts`).  The table without the run is a new
    version, committed to the same log after it is written in full: an
    interrupted withdrawal leaves the table as it was and can be run again, and a
    repeated one writes nothing.  Later merges leave the run out until its rows
    are delivered changed, or are merged again with :func:`merge_batch`.
    """
    target = target or new_work_dir(spark, "merged-extract")
    log_dir = os.path.join(target, "_log")
    stored = merge_subscription_extracts(spark, data_dir, target)
    withdrawn = rows_of_run(spark, data_dir, run_id)
    if stored.filter(withdrawn).isEmpty():
        return stored
    version = max(r["version"] for r in _read_log(spark, log_dir)) + 1
    path = os.path.join(target, f"v{version:05d}-{uuid.uuid4().hex[:8]}")
    withdraw_rows(stored, read_subscriptions(spark, data_dir), withdrawn).write.mode("errorifexists").parquet(path)
    entry = spark.createDataFrame([(version, f"without run {run_id}", path, None, None)], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").json(log_dir)
    return spark.read.parquet(path)


WITHDRAW_EXTRACT_RUN_JOB_SQL = """WITH kept AS (
    SELECT DISTINCT * FROM subscriptions s
    WHERE NOT EXISTS (SELECT 1 FROM extract_runs r WHERE run_id = 3 AND started_at <= extracted_at AND extracted_at < ended_at)
)
SELECT * FROM kept s WHERE extracted_at = (SELECT max(x.extracted_at) FROM kept x WHERE x.customer_id = s.customer_id)"""


def survival_table_job(spark: SparkSession, data_dir: str, table: str = "survival_table") -> DataFrame:
    """Store the overall life table as ``table``."""
    return store(life_table(eligible(spark, data_dir)), table)


SURVIVAL_TABLE_JOB_SQL = LIFE_TABLE_SQL


def stratified_survival_table_job(
    spark: SparkSession, data_dir: str, table: str = "stratified_survival_table"
) -> DataFrame:
    """Store the life table per market and channel as ``table``."""
    return store(life_table(eligible(spark, data_dir), STRATA), table)


STRATIFIED_SURVIVAL_TABLE_JOB_SQL = STRATIFIED_LIFE_TABLE_SQL


def revenue_rate_table_job(spark: SparkSession, data_dir: str, table: str = "revenue_rate_table") -> DataFrame:
    """Store the daily revenue rate per market and channel as ``table``."""
    return store(vl.revenue_rates(current(spark, data_dir), STRATA), table)


REVENUE_RATE_TABLE_JOB_SQL = REVENUE_RATES_SQL


def first_year_revenue_job(
    spark: SparkSession,
    data_dir: str,
    table: str = "first_year_revenue",
    rates_table: str = "revenue_rate_table",
    curves_table: str = "stratified_survival_table",
    horizon: int = 365,
) -> DataFrame:
    """Store the rates and stratified life table, then the expected first-year
    revenue of one new start per stratum computed from the stored tables.

    The current state feeds both stored tables, so its needed columns are
    kept (memory, then disk) for the second write instead of being shuffled
    again; cached blocks lost with an executor are recomputed from lineage.
    """
    cur = current(spark, data_dir).select(
        "customer_id", "start_date", "stop_type", "market", "channel", "monthly_fee", "tenure"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rates = store(vl.revenue_rates(cur, STRATA), rates_table)
        curves = store(life_table(eligible_subscriptions(cur), STRATA), curves_table)
    finally:
        cur.unpersist()
    return store(vl.new_customer_revenue(curves, rates, STRATA, horizon), table)


FIRST_YEAR_REVENUE_JOB_SQL = f"""WITH {VALUE_CTE},
first AS (SELECT market, channel, sum(survival) AS expected_days FROM daily WHERE day < 365 GROUP BY ALL)
SELECT f.market, f.channel, f.expected_days, r.daily_revenue, f.expected_days * r.daily_revenue AS revenue
FROM first f LEFT JOIN rates r ON r.market = f.market AND r.channel = f.channel"""


def base_forecast_job(spark: SparkSession, data_dir: str, table: str = "base_forecast", horizon: int = 365) -> DataFrame:
    """Store next-year revenue expected from today's active subscriptions."""
    valued = vl.valued_life_table(eligible(spark, data_dir), STRATA)
    return store(vl.customer_base_revenue(valued, STRATA, horizon), table)


BASE_FORECAST_JOB_SQL = CUSTOMER_BASE_REVENUE_SQL


def as_of_cube_job(spark: SparkSession, data_dir: str, table: str = "as_of_cube") -> DataFrame:
    """Store the subscriptions counted by market, channel, start and stop day,
    from which ``compare.counts_from_cube`` answers any past cutoff without
    reading subscriptions."""
    return store(compare.as_of_cube(eligible(spark, data_dir), STRATA), table)


AS_OF_CUBE_JOB_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT market, channel, start_date, CASE WHEN stopped THEN stop_date END AS stop_date,
       CASE WHEN stopped THEN tenure END AS tenure, stopped, count(*) AS n_subs
FROM elig GROUP BY ALL"""
