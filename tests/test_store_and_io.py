"""Staged replacement with recovery, CSV round trips, JDBC through an in-memory database,
and the restartable property update."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests import golden
from wellplan import queries
from wellplan.plans import jobs
from wellplan.sources.store import pending_stages, read_stored, recover_table, replace_table, retired_versions
from wellplan.sources.tables import read_properties


class Stop(RuntimeError):
    pass


def _stop_at(step):
    def hook(name):
        if name == step:
            raise Stop(name)

    return hook


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("step", ["staged", "replacing", "replaced"])
def test_replace_survives_a_stop_at_any_step(spark, scratch_dir, step):
    target = os.path.join(scratch_dir, "table")
    old = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    old.write.parquet(target)
    new = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "k int, v string")
    with pytest.raises(Stop):
        replace_table(new, target, hook=_stop_at(step))
    assert _rows(read_stored(spark, target)) == _rows(new if step == "replaced" else old)
    assert recover_table(spark, target) == (step != "replaced")
    assert _rows(read_stored(spark, target)) == _rows(new)
    assert pending_stages(spark, target) == []


def test_old_rows_stay_after_a_write_that_failed_midway(spark, scratch_dir):
    target = os.path.join(scratch_dir, "table")
    old = spark.range(100)
    old.write.parquet(target)
    broken = old.select(F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("broken row"))).alias("id"))
    with pytest.raises(Exception, match="broken row"):
        replace_table(broken, target)
    assert not recover_table(spark, target)
    assert read_stored(spark, target).count() == 100


def test_recovery_never_brings_back_an_older_version(spark, scratch_dir):
    target = os.path.join(scratch_dir, "table")
    with pytest.raises(Stop):
        replace_table(spark.range(2), target, hook=_stop_at("staged"))
    replace_table(spark.range(3), target)
    assert not recover_table(spark, target)
    assert read_stored(spark, target).count() == 3


def test_replace_from_itself_keeps_the_rows(spark, scratch_dir):
    target = os.path.join(scratch_dir, "table")
    replace_table(spark.createDataFrame([(1, "a")], "k int, v string"), target)
    replace_table(read_stored(spark, target).withColumn("v", F.upper("v")), target)
    assert _rows(read_stored(spark, target)) == [(1, "A")]


def test_readers_see_the_replaced_property_table(spark, sf0001, scratch_dir):
    target = os.path.join(scratch_dir, "property_master.parquet")
    read_properties(spark, sf0001).write.parquet(target)
    replace_table(read_properties(spark, scratch_dir).withColumn("lease", F.lit("new")), target)
    assert [r.lease for r in queries.fetch_property_table(spark, scratch_dir).select("lease").distinct().collect()] == ["new"]


def test_versions_do_not_pile_up(spark, scratch_dir):
    target = os.path.join(scratch_dir, "table")
    left = os.path.join(f"{target}.versions", "0000000001")
    spark.range(1).write.parquet(f"{left}/data")
    open(f"{left}/_CURRENT", "w").close()
    for rows in range(2, 7):
        replace_table(spark.range(rows), target)
    assert read_stored(spark, target).count() == 6
    # The version before the current one stays for its readers, and another run's is only listed.
    assert sorted(os.listdir(f"{target}.versions")) == ["0000000001", "0000000005", "0000000006"]
    assert retired_versions(spark, target) == [left]


def _golden_inputs(spark, base):
    paths = {}
    for name, df in (
        ("inventory", golden.inventory(spark)),
        ("briscoe", golden.briscoe(spark)),
        ("galvan", golden.galvan(spark)),
        ("properties", golden.properties(spark)),
    ):
        paths[name] = os.path.join(base, name)
        df.write.parquet(paths[name])
    return jobs.Inputs(**paths)


@pytest.mark.parametrize("step", ["staged", "replacing", "replaced"])
def test_rerun_after_a_stop_equals_one_clean_run(spark, scratch_dir, step):
    inputs = _golden_inputs(spark, os.path.join(scratch_dir, "in"))
    clean = jobs.run_property_update(spark, inputs, os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "o1"))
    expected = _rows(clean)
    store = os.path.join(scratch_dir, "store")
    with pytest.raises(Stop):
        jobs.run_property_update(spark, inputs, store, os.path.join(scratch_dir, "o2"), hook=_stop_at(step))
    again = jobs.run_property_update(spark, inputs, store, os.path.join(scratch_dir, "o3"))
    assert _rows(again) == expected
    twice = jobs.run_property_update(spark, inputs, store, os.path.join(scratch_dir, "o4"))
    assert _rows(twice) == expected


def _export_csv(df, path, headers=None):
    """Write rows as one headed CSV file in row_num order, without the position column,
    ``NA`` for nulls, under the given raw headers."""
    out = df.orderBy("row_num").drop("row_num")
    for name, header in (headers or {}).items():
        out = out.withColumnRenamed(name, header)
    out.coalesce(1).write.option("header", "true").option("nullValue", "NA").csv(path)
    return path
