"""Validation reports on small made-up inputs, odd rows included."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame

from tests import golden
from wellplan.plans import curves, jobs, properties, reports, wells


def test_spacing_name_mismatches(spark):
    lines = [
        ("S", "U1", "LOWER 625", "B10", "LOWER", 625, "AREAB", "7500"),
        ("S", "U2", "LOWER 625", "B10", "LOWER", 600, "AREAB", "7500"),
        ("S", "U3", "INT-900", "B10", "LOWER", 900, "AREAB", "7500"),
        ("S", "U4", "UPPER  1250 ", "B10", "UPPER", 1250, "AREAB", "7500"),
        ("S", "U5", "long", "B10", "LOWER", 625, "AREAB", "7500"),
        ("S", "U6", None, "B10", "LOWER", 625, "AREAB", "7500"),
        ("S", "U7", "LOWER 625", "B10", "LOWER", None, "AREAB", "7500"),
        ("S", "U8", "LOWER 99999999999999999999999", "B10", "LOWER", 5, "AREAB", "7500"),
        ("S", "U9", "lower 900", "B10", "LOWER", 625, "AREAB", "7500"),
    ]
    got = sorted(
        (r.row_num, r.stick_map, r.name_spacing)
        for r in reports.spacing_name_mismatches(golden.inventory(spark, lines)).collect()
    )
    assert got == [(2, 600, 625), (9, 625, 900)]


def test_slot_reuse_report_counts_reused_and_overwritten_slots(spark):
    props = spark.createDataFrame(
        [
            ("P1", "RM", "UPSIDE", "S_1"),
            ("P2", "RM", "UPSIDE", "OLD"),
            ("P3", "RM", None, None),
            ("P4", "RM", "BASE", "X"),
            ("P5", "RM", "UPSIDE", None),
            ("P6", "NON_RM", "UPSIDE", "S_9"),
        ],
        "propnum string, corp_ryder string, corp10 string, lease string",
    )
    placed = spark.createDataFrame(
        [("P1", "S", "S_1"), ("P2", "S", "S_2"), ("P3", "S", "S_3"), ("P4", "T", "T_1"), ("P5", "T", "T_2")],
        "PROPNUM string, scenario string, lease string",
    )
    got = {r.scenario: (r.wells, r.reused, r.overwritten) for r in reports.slot_reuse_report(props, placed).collect()}
    assert got == {"S": (3, 2, 1), "T": (2, 1, 1)}


def test_wells_csv_round_trip_in_naming_order(spark, scratch_dir):
    catalog = curves.build_curve_catalog(golden.briscoe(spark), golden.galvan(spark))
    placed = properties.place_wells(wells.build_wells(golden.inventory(spark)), catalog, golden.properties(spark))
    back = jobs.export_wells_csv(placed, os.path.join(scratch_dir, "wells_csv"))
    rows = back.orderBy("idx").collect()
    expected = placed.orderBy("n").collect()
    assert [r.idx for r in rows] == list(range(1, len(expected) + 1))
    assert [r.lease for r in rows] == [r.lease for r in expected]
    by_lease = {r.lease: r for r in rows}
    for w in expected:
        r = by_lease[w.lease]
        # A well without a curve id and a lateral that is no number are written as NA.
        assert r.id == (w.id if w.id is not None else "NA")
        assert r.eff_lat == ("NA" if w.eff_lat is None else f"{w.eff_lat:g}")
        assert r.loe == f"{w.loe:g}"


def test_curve_key_near_misses_counts_neighbours_per_part(spark):
    from wellplan.functions.text import compose_key
    from wellplan.plans.curves import KEY_PARTS

    schema = "tc_region string, tc_sub string, zone string, h2s string, cc_dec string, eff_lat string, spacing string"
    catalog = spark.createDataFrame(
        [
            ("B", "B10", "LEF", "NOH2S", "AREAB_LEF", "7500", "625"),
            ("B", "B10", "LEF", "NOH2S", "AREAB_LEF", "10000", "625"),
            ("B", "B10", "LEF", "NOH2S", "AREAB_LEF", "5000", "625"),
            ("B", "B10", "UEF", "NOH2S", "AREAB_UEF", "7500", "625"),
            ("K", "K30", None, "NOH2S", "AREAK", "7500", "900"),
        ],
        schema,
    ).withColumn("tc_name", compose_key(KEY_PARTS))
    wells = spark.createDataFrame(
        [
            ("B", "B10", "LEF", "NOH2S", "AREAB_LEF", "7,500", "625"),
            ("B", "B10", "LEF", "NOH2S", "AREAB_LEF", "7,500", "625"),
            ("B", "B10", "LEF", "NOH2S", "AREAB_LEF", "7500", "625"),
            ("K", "K30", None, "NOH2S", "AREAK", "7500", "625"),
        ],
        schema,
    ).withColumn("tc_name", compose_key(KEY_PARTS))
    result = reports.curve_key_near_misses(wells, catalog)
    got = sorted((r.tc_name, r.wells, r.part, r.catalog_keys, r.example_key) for r in result.collect())
    assert got == [
        ("B_B10_LEF_NOH2S_AREAB_LEF_7,500_625", 2, "eff_lat", 3, "B_B10_LEF_NOH2S_AREAB_LEF_10000_625"),
        ("K_K30_NA_NOH2S_AREAK_7500_625", 1, "spacing", 1, "K_K30_NA_NOH2S_AREAK_7500_900"),
    ]
    text = result._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in text and "Cartesian" not in text


def test_estimated_curve_keys_are_within_five_percent(spark):
    sizes = {"one": 1, "few": 40, "many": 5_000, "most": 200_000}
    wells_of = [
        spark.range(2 * size).selectExpr(f"'{name}' AS scenario", f"concat('KEY_', id % {size}) AS tc_name")
        for name, size in sizes.items()
    ]
    found = dict(reports.approx_distinct_curve_keys(reduce(DataFrame.union, wells_of)).collect())
    assert found.keys() == sizes.keys()
    assert all(abs(found[name] - size) <= 0.05 * size for name, size in sizes.items())
