"""Raw headers, tables stored as folders, NaN values and session time zones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wellplan import queries
from wellplan.operators.cleaning import clean_cells, drop_incomplete, split_incomplete
from wellplan.plans import jobs, reports
from wellplan.sources.tables import INVENTORY_SCHEMA, read_inventory

RAW_HEADERS = {
    "scenario_uid": "Scenario UID",
    "tc_sub_region": "TC Sub Region",
    "lower_upper": "Lower/Upper",
    "corpcall_dec": "CorpCall.Dec",
    "notes": "Notes",
}


def test_parquet_export_with_raw_headers(spark, sf0001, scratch_dir):
    table = read_inventory(spark, sf0001)
    path = os.path.join(scratch_dir, "raw")
    table.withColumnsRenamed({c: h for c, h in RAW_HEADERS.items() if "." not in h}).write.parquet(path)
    assert jobs.read_export(spark, path, INVENTORY_SCHEMA).exceptAll(table).isEmpty()
    lacking = os.path.join(scratch_dir, "lacking")
    table.drop("stick_map").write.parquet(lacking)
    with pytest.raises(ValueError, match="stick_map"):
        jobs.read_export(spark, lacking, INVENTORY_SCHEMA)


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, scratch_dir):
    read_inventory(spark, sf0001).repartition(3).write.parquet(os.path.join(scratch_dir, "well_inventory.parquet"))
    for tables in (sf0001, scratch_dir):
        streamed = {tuple(r) for r in queries.stream_scenario_well_counts(spark, tables).collect()}
        assert streamed == {tuple(r) for r in queries.scenario_well_counts(spark, tables).collect()} != set()


def test_nan_counts_as_a_value(spark):
    rows = spark.createDataFrame([(1, float("nan")), (2, None), (3, 1.0)], "k int, v double")
    assert {r.k for r in drop_incomplete(rows).collect()} == {1, 3}
    complete, incomplete = split_incomplete(rows)
    assert complete.count() + incomplete.count() == 3


def test_results_do_not_depend_on_the_time_zone(spark):
    text = spark.createDataFrame([(1, "2026-03-08 03:30:00"), (2, "2026-03-08 01:30:00"), (3, "2026-03-08 02:30:00")], "row_num long, t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        edits = text.select("row_num", F.col("t").cast("timestamp_ntz").alias("edited_at"))
        late = {r.row_num: r.lag_us for r in reports.late_inventory_edits(edits).collect()}
        assert late == {2: 7_200_000_000, 3: 3_600_000_000}
        assert {r.edited_at for r in clean_cells(edits).collect()} == {
            "2026 03 08 03:30:00", "2026 03 08 01:30:00", "2026 03 08 02:30:00"
        }
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
