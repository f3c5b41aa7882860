"""Edge cases of the well and curve rules, each pinned by a small made-up input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import golden
from wellplan.plans import curves, properties, wells
from wellplan.sources.tables import SEGMENT_SCHEMA


def _one_well(spark, sub="B10", lower_upper="LOWER", lateral="7500", scenario="S", spacing="LOWER 625"):
    line = (scenario, "U", spacing, sub, lower_upper, 625, "AREAB", lateral)
    return wells.well_rows(golden.inventory(spark, [line])).collect()


def test_blank_lower_upper_is_kept_with_upper_zone(spark):
    rows = _one_well(spark, lower_upper="")
    assert [r.zone for r in rows] == ["UEF"]


def test_lower_case_lower_upper_gives_upper_zone(spark):
    assert [r.zone for r in _one_well(spark, lower_upper="Lower")] == ["UEF"]


def test_text_lateral_stays_in_the_key(spark):
    rows = _one_well(spark, lateral="long")
    assert rows[0].tc_name.endswith("_long_625")


def test_recode_keeps_district_of_the_old_code(spark):
    built = wells.build_wells(golden.inventory(spark, [("S", "U", "LOWER 625", "A6W", "LOWER", 625, "AREAA", "7500")]))
    r = built.collect()[0]
    assert (r.tc_sub, r.district) == ("A4W", "NORTH")
    assert "A4W" in r.tc_name and "A6W" not in r.tc_name


def test_brisa_region_and_design(spark):
    r = _one_well(spark, sub="BRISA")[0]
    assert (r.tc_region, r.frac_design) == ("B", "SW_540_FULL_PRIME")


def test_sour_suffix_defeats_exact_codes(spark):
    r = [x for x in _one_well(spark, sub="SA_A H2S") if x.branch == 1][0]
    assert (r.tc_region, r.tc_sub) == ("S", "SA_A")


def test_dash_slash_and_spaces_are_cleaned_but_not_trimmed(spark):
    r = _one_well(spark, sub="C7-H2S", scenario="A - B")[0]
    assert r.scenario == "A   B"
    assert r.tc_sub == "C7"


def test_numeric_scenarios_sort_as_text(spark):
    lines = [
        ("2", "U1", "LOWER 625", "B10", "LOWER", 625, "AREAB", "7500"),
        ("10", "U2", "LOWER 625", "B10", "LOWER", 625, "AREAB", "7500"),
    ]
    got = {r.scenario_uid: r.lease for r in wells.build_wells(golden.inventory(spark, lines)).collect()}
    assert got == {"U2": "10_1", "U1": "2_2"}


def test_exclusive_tagging_gives_one_row_per_line(spark):
    rows = wells.tag_sour_gas(wells.clean_inventory(golden.inventory(spark)), exclusive=True).collect()
    assert len(rows) == 7
    assert {r.row_num: r.branch for r in rows}[2] == 2


def test_short_briscoe_label(spark):
    labels = spark.createDataFrame([("TC K30", 1)], "lease string, first_row long")
    r = curves.parse_briscoe_labels(labels).collect()[0]
    key = "_".join(
        x if x is not None else "NA" for x in (r.tc_region, r.tc_sub, r.zone, r.h2s, r.cc_dec, r.eff_lat, r.spacing)
    )
    assert (r.rule, key) == ("b8", "K_K30_NA_NOH2S_TC_K30_NA")


def test_any_character_dot_in_area_pattern(spark):
    labels = spark.createDataFrame([("TC B40 LEF 900 AREAB_6X0 6000", 1)], "lease string, first_row long")
    assert [r.rule for r in curves.parse_briscoe_labels(labels).collect()] == ["b1"]


def test_galvan_third_layout_reads_zone_from_fourth_word(spark):
    labels = spark.createDataFrame([("TC C7 X IEF 625 AREAC 7500", 1)], "lease string, first_row long")
    r = curves.parse_galvan_labels(labels).collect()[0]
    assert (r.rule, r.zone, r.cc_dec) == ("g3", "IEF", "AREAC_IEF")


def test_galvan_label_without_third_word_has_no_area_code(spark):
    labels = spark.createDataFrame([("TC", 1)], "lease string, first_row long")
    r = curves.parse_galvan_labels(labels).collect()[0]
    assert r.cc_dec is None


def test_same_key_twice_gives_the_lower_id_once(spark):
    catalog = spark.createDataFrame([("K", 7), ("K", 3)], "tc_name string, id long")
    w = spark.createDataFrame([("W1", "K"), ("W2", "Z")], "lease string, tc_name string")
    got = {r.lease: r.id for r in properties.match_wells_to_curves(w, catalog).collect()}
    assert got == {"W1": 3, "W2": None}


def test_missing_segment_shifts_rows_and_drops_the_curve(spark):
    rows = golden.segment_rows([("B02", "TC B10 LEF 625 AREAB_6.0 7500")], 7)
    rows[1] = rows[1][:4] + (None,) + rows[1][5:]
    b = spark.createDataFrame(rows, SEGMENT_SCHEMA)
    g = spark.createDataFrame([], SEGMENT_SCHEMA)
    p = curves.extract_curve_parameters(b, g).collect()[0]
    assert p.BU_Q1 == 4000 and p.YIELD_Q3 is None
    catalog = curves.build_curve_catalog(b, g)
    assert curves.build_curve_lookup(curves.extract_curve_parameters(b, g), catalog).count() == 0


def test_five_row_curve_is_an_error(spark):
    b = spark.createDataFrame(golden.segment_rows([("B02", "TC B10 LEF 625 AREAB_6.0 7500")], 5), SEGMENT_SCHEMA)
    g = spark.createDataFrame([], SEGMENT_SCHEMA)
    with pytest.raises(Exception, match="fewer than 6"):
        curves.extract_curve_parameters(b, g).collect()


@pytest.mark.parametrize("slots", [4, 5])
def test_too_few_slots_is_an_error(spark, slots):
    built = wells.build_wells(golden.inventory(spark))
    catalog = curves.build_curve_catalog(golden.briscoe(spark), golden.galvan(spark))
    props = golden.properties(spark, count=slots, kept=())
    with pytest.raises(Exception, match="fewer free property slots"):
        properties.place_wells(built, catalog, props).collect()


def test_repeated_slot_key_is_an_error(spark):
    built = wells.build_wells(golden.inventory(spark))
    catalog = curves.build_curve_catalog(golden.briscoe(spark), golden.galvan(spark))
    props = golden.properties(spark)
    props = props.unionByName(props.filter(F.col("propnum") == "P03"))
    with pytest.raises(Exception, match="missing or repeated"):
        properties.place_wells(built, catalog, props).collect()


def test_one_line_inventory(spark):
    rows = _one_well(spark)
    assert len(rows) == 1 and rows[0].tc_name == "B_B10_LEF_NOH2S_AREAB_LEF_7500_625"


def test_odd_tables_prepare_wells(spark, odd_dir):
    from wellplan import queries

    w = queries.prepare_wells(spark, odd_dir)
    assert w.count() == w.select("lease").distinct().count() > 0


def test_odd_tables_have_short_curves(spark, odd_dir):
    from wellplan import queries

    with pytest.raises(Exception, match="fewer than 6"):
        queries.extract_curve_parameters(spark, odd_dir).collect()


def test_count_check_passes_equal_counts_and_names_changed_scenarios(spark):
    from wellplan.plans.jobs import compare_counts, scenario_count_report

    before = spark.createDataFrame([("A", 3), ("B", 2), ("C", 1)], "scenario string, wells long")
    same = spark.createDataFrame([("C", 1), ("A", 3), ("B", 2)], "scenario string, wells long")
    total = compare_counts(scenario_count_report(before, same))
    assert (total.scenarios, total.before, total.after, total.changed) == (3, 6, 6, 0)
    moved = spark.createDataFrame([("A", 3), ("B", 1), ("D", 1)], "scenario string, wells long")
    with pytest.raises(RuntimeError, match=r"in 3 scenarios.*\('B', 2, 1\), \('C', 1, None\), \('D', None, 1\)"):
        compare_counts(scenario_count_report(before, moved))
