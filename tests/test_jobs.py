"""Stored-table jobs: merges in any order, reruns and schema checks."""

import datetime as dt
import math
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnscope.operators.compare import counts_as_of, counts_from_cube
from churnscope.operators.state import current_state
from churnscope.plans import jobs
from churnscope.plans.inputs import eligible
from churnscope.sources import read_subscriptions
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def data_dir(test_data_dir):
    return os.path.join(test_data_dir, "odd")


def _days(spark, data_dir):
    extract = read_subscriptions(spark, data_dir)
    return [r[0] for r in extract.select(F.date_format("extracted_at", "yyyy-MM-dd")).distinct().collect()]


def test_merge_in_any_order_with_replays_and_resume(spark, tmp_path, data_dir):
    days = _days(spark, data_dir)
    random.Random(5).shuffle(days)
    expected = current_state(read_subscriptions(spark, data_dir)).toPandas()
    target = str(tmp_path / "merged")
    half = days[: len(days) // 2]
    jobs.merge_subscription_extracts(spark, data_dir, target, half, batches_per_version=1)
    # Resume with every batch, the first half replayed, the rest three at a time.
    merged = jobs.merge_subscription_extracts(spark, data_dir, target, half + days, batches_per_version=3)
    assert_same_rows(merged.toPandas(), expected)
    log = spark.read.json(os.path.join(target, "_log"))
    assert log.count() == len(days)
    assert log.select("version").distinct().count() == len(half) + math.ceil((len(days) - len(half)) / 3)


def test_merge_creates_the_table_and_upserts_the_rest(spark, tmp_path, data_dir):
    expected = current_state(read_subscriptions(spark, data_dir)).toPandas()
    target = str(tmp_path / "merged")
    merged = jobs.merge_subscription_extracts(spark, data_dir, target)
    assert_same_rows(merged.toPandas(), expected)
    log = spark.read.json(os.path.join(target, "_log"))
    assert log.count() == len(_days(spark, data_dir))
    assert log.select("version").distinct().count() == 2
    # Running again finds every batch in the log and writes nothing new.
    again = jobs.merge_subscription_extracts(spark, data_dir, target)
    assert_same_rows(again.toPandas(), expected)
    assert spark.read.json(os.path.join(target, "_log")).count() == log.count()


def test_late_rows_of_a_merged_day_are_merged(spark, tmp_path, data_dir):
    whole = read_subscriptions(spark, data_dir)
    half, target = str(tmp_path / "half"), str(tmp_path / "merged")
    whole.filter("customer_id % 2 = 0").write.parquet(f"{half}/subscriptions.parquet")
    jobs.merge_subscription_extracts(spark, half, target)
    merged = jobs.merge_subscription_extracts(spark, data_dir, target)
    assert_same_rows(merged.toPandas(), current_state(whole).toPandas())
    versions = len(os.listdir(target))
    jobs.merge_subscription_extracts(spark, data_dir, target)
    assert len(os.listdir(target)) == versions


def test_merge_filter_reaches_the_scan(spark, data_dir):
    extract = read_subscriptions(spark, data_dir)
    days = _days(spark, data_dir)[:3]
    rows = extract.filter(jobs._on_days(extract, days))
    assert rows.count() == extract.filter(F.date_format("extracted_at", "yyyy-MM-dd").isin(days)).count()
    assert "GreaterThanOrEqual(extracted_at" in rows._jdf.queryExecution().executedPlan().toString()


def test_failed_rerun_keeps_the_table(spark, data_dir):
    before = jobs.store(spark.range(5), "kept_on_failure").count()
    failing = spark.range(5).select(F.raise_error(F.lit("made up for the test")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up for the test"):
        jobs.store(failing, "kept_on_failure")
    assert spark.table("kept_on_failure").count() == before == 5
    assert jobs.store(spark.range(7), "kept_on_failure").count() == spark.table("kept_on_failure").count() == 7
    assert jobs.store(spark.range(2).withColumnRenamed("id", "other"), "kept_on_failure").columns == ["other"]


def test_ingest_rerun_replaces(spark, data_dir):
    first = jobs.ingest_subscription_extract(spark, data_dir, "t_clean", "t_quarantine").count()
    n_clean, n_quarantine = spark.table("t_clean").count(), spark.table("t_quarantine").count()
    second = jobs.ingest_subscription_extract(spark, data_dir, "t_clean", "t_quarantine")
    assert spark.table("t_clean").count() == n_clean and spark.table("t_quarantine").count() == n_quarantine
    assert first == second.count() == n_clean + n_quarantine
    assert second.groupBy("customer_id").count().filter("count > 1").count() == 0


def test_schema_mismatch_fails(spark, tmp_path, data_dir):
    table = pq.read_table(os.path.join(data_dir, "subscriptions.parquet"))
    # A deliberately broken copy made up for the test: tenure stored as text.
    broken = table.set_column(table.schema.get_field_index("tenure"), "tenure", pa.array([str(v) for v in table.column("tenure").to_pylist()]))
    folder = tmp_path / "broken"
    folder.mkdir()
    pq.write_table(broken, folder / "subscriptions.parquet")
    with pytest.raises(ValueError, match="tenure"):
        jobs.ingest_subscription_extract(spark, str(folder), "b_clean", "b_quarantine")


def test_table_jobs_replace_earlier_runs(spark, data_dir):
    first = jobs.survival_table_job(spark, data_dir, "s_table").count()
    second = jobs.survival_table_job(spark, data_dir, "s_table").count()
    assert first == second == spark.table("s_table").count()


def test_store_leaves_files_of_an_earlier_session_alone(spark, data_dir):
    root = spark.catalog.getDatabase(spark.catalog.currentDatabase()).locationUri
    # Files of a table whose catalog entry was lost with its session.
    left = f"{root.rstrip('/')}/left_behind"
    spark.range(3).write.mode("overwrite").parquet(left)
    stored = jobs.survival_table_job(spark, data_dir, "left_behind")
    assert "id" not in stored.columns
    again = jobs.survival_table_job(spark, data_dir, "left_behind")
    assert stored.count() == again.count() == spark.table("left_behind").count()
    assert spark.read.parquet(left).count() == 3


def test_rerun_keeps_the_earlier_version(spark, data_dir):
    jobs.revenue_rate_table_job(spark, data_dir, "kept_rates")
    first = spark.table("kept_rates").inputFiles()
    jobs.revenue_rate_table_job(spark, data_dir, "kept_rates")
    second = spark.table("kept_rates").inputFiles()
    assert set(first).isdisjoint(second)
    assert all(os.path.exists(f.removeprefix("file:")) for f in first)


@pytest.mark.parametrize("broadcast_keys", [0, 10**6])
def test_merge_batch_with_and_without_broadcast_ids(spark, data_dir, broadcast_keys):
    extract = read_subscriptions(spark, data_dir)
    day = F.date_format("extracted_at", "yyyy-MM-dd")
    # The main run as stored, then the later corrections and the older
    # snapshots (rows that must not replace newer ones) as one batch.
    stored = current_state(extract.filter(day == "2006-12-28"))
    batch = extract.filter(day != "2006-12-28")
    merged = jobs.merge_batch(stored, batch, broadcast_keys)
    assert_same_rows(merged.toPandas(), current_state(extract).toPandas())
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert ("BroadcastHashJoin" in plan) == (broadcast_keys > 0)


@pytest.mark.parametrize("small", [True, False])
def test_merge_of_a_batch_of_known_size_reads_nothing_beforehand(spark, data_dir, small):
    extract = read_subscriptions(spark, data_dir)
    day = F.date_format("extracted_at", "yyyy-MM-dd")
    stored, batch = current_state(extract.filter(day == "2006-12-28")), extract.filter(day != "2006-12-28")
    spark.sparkContext.setJobGroup(f"merge-{small}", "plan a merge")
    merged = jobs.merge_batch(stored, batch.unionByName(batch), small=small)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(f"merge-{small}")
    assert_same_rows(merged.toPandas(), current_state(extract).toPandas())
    assert spark.sparkContext.statusTracker().getJobIdsForGroup(f"merge-{small}")


def test_ids_are_counted_only_if_row_counts_leave_it_open():
    assert jobs._is_small(5, 0, broadcast_keys=5) and jobs._is_small(5, 100, broadcast_keys=5)
    assert jobs._is_small(6, 6, broadcast_keys=5) is False
    assert jobs._is_small(6, 7, broadcast_keys=5) is None


@pytest.mark.parametrize("broadcast_keys", [0, 10**6])
@pytest.mark.parametrize("run_id", [1, 3])
def test_withdrawn_rows_leave_what_merging_the_others_gives(spark, data_dir, run_id, broadcast_keys):
    extract, withdrawn = read_subscriptions(spark, data_dir), jobs.rows_of_run(spark, data_dir, run_id)
    whole = current_state(extract)
    without = jobs.withdraw_rows(whole, extract, withdrawn, broadcast_keys)
    assert_same_rows(without.toPandas(), current_state(extract.filter(~withdrawn)).toPandas())
    assert_same_rows(jobs.merge_batch(without, extract.filter(withdrawn)).toPandas(), whole.toPandas())


def test_interrupted_withdrawal_can_be_run_again(spark, tmp_path, data_dir, monkeypatch):
    target = str(tmp_path / "merged")
    merged = jobs.merge_subscription_extracts(spark, data_dir, target).toPandas()
    failing = lambda stored, *_: stored.withColumn("tenure", F.raise_error(F.lit("made up for the test")).cast("int"))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made up for the test"):
        patch.setattr(jobs, "withdraw_rows", failing)
        jobs.withdraw_extract_run_job(spark, data_dir, target)
    assert_same_rows(jobs.merge_subscription_extracts(spark, data_dir, target).toPandas(), merged)
    without = jobs.withdraw_extract_run_job(spark, data_dir, target).toPandas()
    assert 0 < len(without) < len(merged)
    versions = len(os.listdir(target))
    for job in (jobs.withdraw_extract_run_job, jobs.merge_subscription_extracts):
        assert_same_rows(job(spark, data_dir, target).toPandas(), without)
    assert len(os.listdir(target)) == versions


def test_unknown_run_fails(spark, data_dir):
    with pytest.raises(ValueError, match="no extract run 999"):
        jobs.rows_of_run(spark, data_dir, 999)


def test_cube_answers_any_cutoff(spark, data_dir):
    cube, rows = jobs.as_of_cube_job(spark, data_dir, "cube_of_days"), eligible(spark, data_dir).cache()
    draw = random.Random(3)
    for cutoff in [dt.date(2003, 12, 31), dt.date(2006, 12, 28), *(dt.date(2004, 1, 1) + dt.timedelta(draw.randrange(1090)) for _ in range(4))]:
        assert_same_rows(counts_from_cube(cube, cutoff).toPandas(), counts_as_of(rows, cutoff).toPandas())
    market = rows.filter("market = 'RDG'")
    found = counts_from_cube(cube, cutoff, ["market"]).filter("market = 'RDG'").drop("market")
    assert_same_rows(found.toPandas(), counts_as_of(market, cutoff).toPandas())
    rows.unpersist()
