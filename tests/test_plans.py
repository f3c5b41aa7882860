"""The physical plans have the intended shape: one scan per fan-out, no Python in the
hot path, pushed filters, pruned columns, partial per-curve limits and bounded broadcasts."""

from __future__ import annotations

import re

import pytest

from tests import golden
from wellplan import queries
from wellplan.plans import curves, properties, wells
from wellplan.plans.reports import property_point_lookup
from wellplan.sources.tables import later_inventory, later_segments, read_inventory, read_properties, read_records


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_branches_come_from_one_scan_without_python(spark, sf001):
    text = plan(wells.well_rows(read_inventory(spark, sf001)))
    assert text.count("FileScan parquet") == 1
    assert "Generate explode" in text
    assert "EvalPython" not in text


def test_per_curve_limit_runs_before_the_shuffle(spark, sf001):
    text = plan(queries.extract_curve_parameters(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(queries.property_month_ends(spark, sf001))
    assert "ReadSchema: struct<propnum:string,first_prod:timestamp_ntz,prop_spud:timestamp_ntz>" in text


def test_point_lookup_pushes_the_key_to_the_scan(spark, sf001):
    text = plan(property_point_lookup(read_properties(spark, sf001), key="P000000000042"))
    assert "PushedFilters: [IsNotNull(propnum), EqualTo(propnum,P000000000042)]" in text


def test_curve_keys_are_broadcast_after_a_size_check(spark, sf001):
    text = plan(queries.match_wells_to_curves(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "EvalPython" not in text


def test_catalog_lookup_join_never_uses_python(spark, sf001):
    b, g = queries._exports(spark, sf001)
    lookup = curves.build_curve_lookup(curves.extract_curve_parameters(b, g), curves.build_curve_catalog(b, g))
    assert "EvalPython" not in plan(lookup)


def test_lookup_gives_the_same_rows_broadcast_or_shuffled(spark):
    from wellplan.operators.relational import lookup_first

    left = spark.range(100).selectExpr("CAST(id % 7 AS STRING) AS k", "id")
    right = spark.range(50).selectExpr("CAST(id % 7 AS STRING) AS k", "id AS v")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    found = []
    try:
        for threshold, join in (("10m", "BroadcastHashJoin"), ("-1", "SortMergeJoin")):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            joined = lookup_first(left, right, ["k"], ["v"], ["v"])
            assert join in plan(joined)
            found.append(sorted(joined.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert found[0] == found[1] == sorted((str(i % 7), i, i % 7) for i in range(100))


def test_update_streams_the_property_table_when_wells_are_few(spark, sf001):
    text = plan(queries.update_properties(spark, sf001))
    assert "BroadcastHashJoin [propnum" in text and "LeftOuter, BuildRight" in text
    assert "SortMergeJoin" not in text


def test_slot_filter_reaches_the_property_scan(spark, sf001):
    text = plan(queries.changed_property_rows(spark, sf001))
    assert "EqualTo(corp_ryder,RM)" in text


def test_update_with_too_few_slots_is_an_error(spark):
    built = wells.build_wells(golden.inventory(spark))
    catalog = curves.build_curve_catalog(golden.briscoe(spark), golden.galvan(spark))
    props = golden.properties(spark, count=4, kept=())
    with pytest.raises(ValueError, match="fewer free property slots"):
        properties.place_wells(built, catalog, props).select("lease").count()


# Nodes that pass rows through unchanged in number.
_PASS_THROUGH = {"WholeStageCodegen", "InputAdapter", "Project", "Filter", "ColumnarToRow", "Sort", "AQEShuffleRead", "ShuffleQueryStage"}
# Nodes whose output is bounded by the number of groups or by a fixed limit.
_BOUNDED = {"HashAggregate", "ObjectHashAggregate", "SortAggregate", "TakeOrderedAndProject", "GlobalLimit", "LocalLimit", "CollectLimit"}


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _physical_nodes(node):
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from _physical_nodes(node.executedPlan())
        return
    yield node
    for child in _children(node):
        yield from _physical_nodes(child)


def _first_real_child(node):
    child = _children(node)[0]
    while child.nodeName().split(" ")[0].split("(")[0] in _PASS_THROUGH:
        child = _children(child)[0]
    return child


@pytest.mark.parametrize(
    "name",
    [
        "name_wells",
        "number_wells_within_scenario",
        "late_inventory_edits",
        "distinct_labels_first_seen",
        "load_curve_segments",
        "first_free_slots",
        "build_curve_catalog",
        "update_properties",
        "number_properties_by_key",
    ],
)
def test_no_full_table_moves_to_one_partition(spark, sf001, name):
    feeders = _single_partition_feeders(getattr(queries, name)(spark, sf001))
    assert all(f in _BOUNDED for f in feeders), f"{name}: {feeders} feed one partition"


def _single_partition_feeders(df) -> list[str]:
    """Names of the nodes right below each exchange into a single partition."""
    root = df._jdf.queryExecution().executedPlan()
    singles = [
        n for n in _physical_nodes(root)
        if n.nodeName() == "Exchange" and "SinglePartition" in n.simpleString(100)
    ]
    return [_first_real_child(e).nodeName() for e in singles]


def test_numbering_sorts_the_rows_once_and_stores_no_copy(spark, sf001):
    numbered = queries.number_properties_by_key(spark, sf001)
    nodes = [n.nodeName() for n in _physical_nodes(numbered._jdf.queryExecution().executedPlan())]
    assert nodes.count("Exchange") == 1 and nodes.count("Sort") == 1
    assert all("property_master" in path for path in numbered.inputFiles())


def test_the_default_key_reaches_the_scan(spark, sf001):
    plan = queries.property_point_lookup(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(propnum," in plan


def test_a_plain_window_over_the_table_is_caught(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    naive = read_inventory(spark, sf001).withColumn("n", F.row_number().over(Window.orderBy("row_num")))
    feeders = _single_partition_feeders(naive)
    assert feeders and not all(f in _BOUNDED for f in feeders)


def test_wells_are_shuffled_for_naming_before_their_columns_are_derived(spark, sf001):
    above, below = plan(wells.build_wells(read_inventory(spark, sf001))).split("Window [", 1)
    assert "GALVEF" in above
    assert "GALVEF" not in below


def test_raw_records_are_read_by_compiled_code(spark, sf001, capsys):
    records = read_records(spark, sf001)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for table in (later_inventory(records), later_segments(records, "BRISCOE")):
            table.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The Java machine only interprets methods of more than 8,000 bytes.
    assert sizes and max(sizes) <= 8000
