"""The hand-traced example end to end: catalog, wells, lookup and properties."""

from __future__ import annotations

import pytest

from tests import golden
from wellplan.plans import curves, properties, wells


@pytest.fixture(scope="module")
def catalog(spark):
    return curves.build_curve_catalog(golden.briscoe(spark), golden.galvan(spark))


@pytest.fixture(scope="module")
def built(spark):
    return wells.build_wells(golden.inventory(spark))


@pytest.fixture(scope="module")
def placed(spark, built, catalog):
    return properties.place_wells(built, catalog, golden.properties(spark))


def test_catalog_ids_and_keys(catalog):
    got = sorted((r.id, r.tc_name) for r in catalog.collect())
    assert got == [
        (1, "B_B10_LEF_NOH2S_AREAB_6_LEF_7500_625"),
        (2, "D_D0_LEF_NOH2S_AREAD_BR_3.7_LEF_10000_1250"),
        (3, "B_B20_UEF_H2S_AREAB_UEF_5000_900"),
        (4, "SAA_H_WEST_UEF_NOH2S_AREAHJ_7500_900"),
        (5, "H_EAST_H_EAST_LEF_NOH2S_AREAHJ_7500_625"),
        (6, "F_WEST_F75_LEF_NOH2S_AREAF_7500_625"),
        (7, "H_WEST_H_WEST_UEF_NOH2S_AREAHJ_5000_900"),
        (8, "E_E45_UEF_H2S_AREAE_5000_625"),
        (9, "A_WEST_A6W_LEF_H2S_AREAA_LEF_7500_625"),
        (10, "A_WEST_A8E_UEF_NOH2S_AREAA_UEF_5000_900"),
        (11, "A_EAST_A10E_IEF_NOH2S_AREAA_LEF_5000_900"),
        (12, "A_EAST_A8E_UEF_NOH2S_AREAA_UEF_5000_900"),
        (13, "C_C7_LEF_H2S_AREAC_LEF_7500_625"),
    ]
    rules = {r.id: r.rule for r in catalog.collect()}
    assert [rules[i] for i in range(1, 14)] == [
        "b1", "b2", "b3", "b4", "b5", "b6", "b7", "b8", "g1", "g1", "g2", "g2", "g3"
    ]


def test_wells_names_curves_and_slots(placed):
    got = sorted((r.lease, r.scenario_uid, r.tc_name, r.id, r.PROPNUM) for r in placed.collect())
    assert got == [
        ("S1_1", "U02", "A_EAST_A10E_IEF_NOH2S_AREAA_LEF_5000_900", "11", "P02"),
        ("S1_2", "U02", "A_EAST_A10E_IEF_NOH2S_AREAA_LEF_5000_900", "11", "P03"),
        ("S1_3", "U01", "A_WEST_A6W_LEF_H2S_AREAA_LEF_7500_625", "9", "P04"),
        ("S1_4", "U03", "C_C7_LEF_H2S_AREAC_LEF_7500_625", "13", "P06"),
        ("S2_5", "U06", "B_B10_IEF_NOH2S_AREAB_6_LEF_7500_625", None, "P07"),
        ("S2_6", "U05", "D_D0_LEF_NOH2S_AREAD_BR_3.7_LEF_10000_1250", "2", "P08"),
        ("S2_7", "U07", "E_E45_UEF_H2S_AREAE_5000_625", "8", "P09"),
        ("S2_8", "U04", "SAA_H_WEST_UEF_NOH2S_AREAHJ_7500_900", "4", "P10"),
    ]


def test_wells_groups_and_costs(placed):
    got = {
        r.scenario_uid: (r.tc_zone, r.team, r.frac_design, r.district, r.intan_cmpl, r.wtr_loe, r.woe, r.loe, r.intan_drl)
        for r in placed.collect()
    }
    assert got == {
        "U01": ("A-LOWER", "GALVEF", "SW_420_FULL_PRIME", "NORTH", 200.0, 3.15, 421.0, 4867.0, 0.50),
        "U02": ("A-LOWER", "GALVEF", "SW_420_FULL_PRIME", "EAST", 200.0, 3.15, 421.0, 4044.0, 0.0),
        "U03": ("C-LOWER", "GALVEF", "SW_340_FULL_PRIME", "SOUTH", 200.0, 3.15, 421.0, 4536.0, 0.27),
        "U04": ("KFH-UPPER", "BRISEF", "SW_540_FULL_PRIME", "NORTH", 0.0, 2.08, 657.0, 4867.0, 0.0),
        "U05": ("DBE-LOWER", "BRISEF", "SW_540_FULL_PRIME", "SOUTH", 0.0, 2.08, 657.0, 4536.0, 0.0),
        "U06": ("DBE-LOWER", "BRISEF", "SW_540_FULL_PRIME", "SOUTH", 200.0, 2.08, 657.0, 4536.0, 0.0),
        "U07": ("DBE-UPPER", "BRISEF", "SW_540_FULL_PRIME", "NORTH", 200.0, 2.08, 657.0, 4867.0, 0.31),
    }


def test_scenario_counts_include_the_doubled_row(built, placed):
    before = {r.scenario: r.wells for r in wells.scenario_well_counts(built).collect()}
    after = {r.scenario: r.wells for r in wells.scenario_well_counts(placed).collect()}
    assert before == after == {"S1": 4, "S2": 4}


def test_lookup_parameters(spark, catalog):
    params = curves.extract_curve_parameters(golden.briscoe(spark), golden.galvan(spark))
    lookup = curves.build_curve_lookup(params, catalog).collect()
    assert sorted(r.id for r in lookup) == list(range(1, 14))
    for r in lookup:
        assert (r.BU_Q1, r.BU_T1, r.BU_D1, r.EXP_Q1, r.EXP_T1, r.EXP_D1, r.HYP_T1, r.HYP_B1, r.HYP_D1,
                r.HYP_Q4, r.HYP_DMIN) == (1000, 1, 5, 4000, 3, 20, 120, 1.1, 65, 10, 6)
        yields = (r.YIELD_Q1, r.YIELD_Q2, r.YIELD_T1, r.YIELD_Q3, r.YIELD_Q4)
        assert yields == ((80, 45, 24, 44, 30) if r.id <= 8 else (0, 0, 0, 0, 0))


def test_properties_update(spark, placed):
    before = golden.properties(spark)
    after = {r.propnum: r for r in properties.update_properties(before, placed).collect()}
    assert len(after) == 12
    for key in ("P01", "P05", "P11", "P12"):
        assert after[key].lease == "OLD" and after[key].corp10 == "OLD" and after[key].eff_lat == -1.0
    assert after["P07"].corp12 is None
    assert after["P04"].type_curve_region == "LEF"
    assert after["P02"].lease == "S1_1" and after["P02"].corp10 == "UPSIDE"
    assert after["P02"].eff_lat == 5000.0 and after["P02"].well_spacing_plan_view == 900.0
    assert all(r.prop_spud.year == 2020 for r in after.values())
    changed = {r.propnum for r in properties.changed_slots(before, placed).collect()}
    assert changed == {"P02", "P03", "P04", "P06", "P07", "P08", "P09", "P10"}
