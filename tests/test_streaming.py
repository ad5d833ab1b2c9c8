"""Streaming results equal their batch counterparts whatever the arrival
order and batch boundaries, including after a restart."""

import os
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from churnscope.plans.curves import life_table
from churnscope.streaming.latest import FIELDS, LATEST_SCHEMA, newest_rows, signed_changes, upsert_latest
from churnscope.streaming.results import (
    active_base_aggregate,
    daily_stops_aggregate,
    life_table_aggregate,
    run,
)
from tests.helpers import assert_same_rows, duckdb_over
from churnscope.streaming import STREAMING_ACTIVE_BASE_SQL, STREAMING_DAILY_STOPS_SQL


@pytest.fixture(scope="module")
def parts(tmp_path_factory, test_data_dir):
    """The smallest extract cut into five files of shuffled rows."""
    table = pq.read_table(os.path.join(test_data_dir, "sf0.001", "subscriptions.parquet"))
    order = np.random.default_rng(3).permutation(table.num_rows)
    folder = tmp_path_factory.mktemp("parts")
    paths = []
    for i, chunk in enumerate(np.array_split(order, 5)):
        path = folder / f"part-{i}.parquet"
        pq.write_table(table.take(chunk), path)
        paths.append(path)
    return paths


def _land(paths, folder):
    folder.mkdir(exist_ok=True)
    for path in paths:
        shutil.copy(path, folder / path.name)


def test_life_table_survives_restart(spark, tmp_path, parts, test_data_dir):
    landing = tmp_path / "landing"
    root = str(tmp_path / "state")
    _land(parts[:2], landing)
    run(spark, str(landing), life_table_aggregate(root), max_files_per_trigger=1)
    partial = life_table_aggregate(root).latest(spark)
    assert partial.count() > 0
    _land(parts[2:], landing)
    run(spark, str(landing), life_table_aggregate(root), max_files_per_trigger=1)
    final = life_table_aggregate(root).latest(spark).toPandas()
    expected = life_table(spark, os.path.join(test_data_dir, "sf0.001")).toPandas()
    assert_same_rows(final, expected)


def test_daily_stops_and_active_base_in_many_batches(spark, tmp_path, parts, test_data_dir):
    landing = tmp_path / "landing"
    _land(parts, landing)
    con = duckdb_over(os.path.join(test_data_dir, "sf0.001"))
    for build, sql in ((daily_stops_aggregate, STREAMING_DAILY_STOPS_SQL), (active_base_aggregate, STREAMING_ACTIVE_BASE_SQL)):
        root = str(tmp_path / build.__name__)
        run(spark, str(landing), build(root), max_files_per_trigger=2)
        assert_same_rows(build(root).latest(spark).toPandas(), con.execute(sql).df())


def test_replayed_files_change_nothing(spark, tmp_path, parts, test_data_dir):
    landing = tmp_path / "landing"
    _land(parts, landing)
    root = str(tmp_path / "state")
    run(spark, str(landing), life_table_aggregate(root))
    before = life_table_aggregate(root).latest(spark).toPandas()
    # The same rows again under new file names: every row is as old as the
    # stored one, so nothing changes.
    for path in parts:
        shutil.copy(path, landing / f"copy-{path.name}")
    run(spark, str(landing), life_table_aggregate(root))
    assert len(os.listdir(os.path.join(root, "_checkpoint", "commits"))) > 2
    assert_same_rows(life_table_aggregate(root).latest(spark).toPandas(), before)


def test_sibling_folders_are_not_read(spark, tmp_path, parts):
    _land(parts[:1], tmp_path / "landing")
    _land(parts[1:], tmp_path / "landing-old")
    root = str(tmp_path / "state")
    run(spark, str(tmp_path / "landing"), life_table_aggregate(root))
    alone = str(tmp_path / "alone")
    run(spark, str(parts[0]), life_table_aggregate(alone))
    assert_same_rows(life_table_aggregate(root).latest(spark).toPandas(), life_table_aggregate(alone).latest(spark).toPandas())


def test_changes_retract_the_row_they_replace(spark):
    def rows(*ids_and_times):
        return spark.createDataFrame([(i, at, True, at, False, None, None, "NORTH", None, None) for i, at in ids_and_times], LATEST_SCHEMA)

    # 1 is corrected, 2 receives an older row, 3 the same row again, 4 none; 5 is new and arrives twice.
    stored = rows((1, 10), (2, 10), (3, 10), (4, 10))
    latest = upsert_latest(stored, newest_rows(rows((1, 20), (2, 5), (3, 10), (5, 7), (5, 6), (5, 7))))
    assert {(r.customer_id, r.order_us, r.changed) for r in latest.collect()} == {
        (1, 20, True), (2, 10, False), (3, 10, False), (4, 10, False), (5, 7, True)
    }
    changes = signed_changes(latest)
    assert changes.columns == ["customer_id", "sign", *FIELDS]
    assert sorted((r.customer_id, r.sign, r.tenure) for r in changes.collect()) == [(1, -1, 10), (1, 1, 20), (5, 1, 7)]
