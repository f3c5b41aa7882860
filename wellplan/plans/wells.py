"""Inventory to wells: clean the planned-well export, branch on sour gas, derive the
curve key, groups and costs, number and name the wells, and recode sub-regions.

Everything up to naming is a chain of narrow transformations over one scan of the
export; the sour-gas branches come from a single ``explode``, not a union of three
scans.  Naming needs one global order and is the only shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellplan.functions.text import compose_key, first_char, replace_first_in_order
from wellplan.operators.cleaning import classify, clean_cells, drop_incomplete, in_set
from wellplan.operators.numbering import global_row_number
from wellplan.operators.relational import fan_out
from wellplan.plans.rules import WELL_RULES, WellRules

ORDER = "row_num"

WELL_COLUMNS = [
    "lease", "scenario", "scenario_uid", "tc_name", "reservoir", "zone", "tc_region",
    "tc_sub", "h2s", "cc_dec", "eff_lat", "spacing", "well_count", "tc_lookup", "tc_zone",
    "team", "frac_design", "intan_cmpl", "district", "wtr_loe", "woe", "loe", "intan_drl",
]


def clean_inventory(raw: DataFrame) -> DataFrame:
    """Complete inventory rows with every cell but the file position as cleaned text."""
    return clean_cells(drop_incomplete(raw), keep=[ORDER])


def sour(df: DataFrame) -> Column:
    return F.col("tc_sub_region").contains("H2S")


def intermediate(df: DataFrame) -> Column:
    return F.col("spacing_name").contains("INT")


def tag_sour_gas(rows: DataFrame, exclusive: bool = False) -> DataFrame:
    """One row per cleaned inventory row and sour-gas branch it meets.

    Branch 1: sour and not intermediate (``H2S``); 2: not sour; 3: intermediate
    (both ``NOH2S``).  An intermediate row that is not sour meets 2 and 3 and becomes two
    wells.  With ``exclusive`` every row keeps only its first branch.
    """
    s, i = sour(rows), intermediate(rows)
    rules = [
        (s & ~i, {"branch": F.lit(1), "h2s": F.lit("H2S")}),
        (~s, {"branch": F.lit(2), "h2s": F.lit("NOH2S")}),
        (i, {"branch": F.lit(3), "h2s": F.lit("NOH2S")}),
    ]
    if exclusive:
        branch = classify([(cond, exprs["branch"]) for cond, exprs in rules], None)
        return rows.withColumns(
            {"branch": branch.cast("int"), "h2s": F.when(branch == 1, "H2S").otherwise("NOH2S")}
        )
    out = fan_out(rows, rules)
    return out.withColumn("branch", F.col("branch").cast("int"))


def branch_count(rows: DataFrame) -> Column:
    """Number of sour-gas branches a cleaned inventory row meets (1 or 2)."""
    s, i = sour(rows), intermediate(rows)
    return (
        F.when(s & ~i, 1).otherwise(0) + F.when(~s, 1).otherwise(0) + F.when(i, 1).otherwise(0)
    ).cast("long")


def derive_inventory_columns(rows: DataFrame) -> DataFrame:
    """Reservoir, zone, spacing, lateral and well count of each cleaned inventory row."""
    reservoir = F.when(intermediate(rows), F.lit("INT")).otherwise(F.col("lower_upper"))
    zone = classify([(F.col("reservoir") == "LOWER", "LEF"), (F.col("reservoir") == "INT", "IEF")], "UEF")
    return (
        rows.withColumn("reservoir", reservoir)
        .withColumns(
            {
                "zone": zone,
                "spacing": F.col("stick_map"),
                "eff_lat": F.col("lateral_bin"),
                "well_count": F.lit(1).cast("long"),
            }
        )
    )


def derive_well_keys(tagged: DataFrame, rules: WellRules = WELL_RULES) -> DataFrame:
    """Zone, sub-region, region, area code and the seven-part curve key ``tc_name``."""
    raw_sub = F.col("tc_sub_region")
    w1 = F.substring_index(raw_sub, " ", 1)
    tc_sub = classify([(raw_sub == "SA_A", "H_WEST"), (raw_sub == "D", "D0")], w1)
    tc_region = classify(
        [
            (in_set("tc_sub", rules.a_east_subs), "A_EAST"),
            (in_set("tc_sub", rules.a_west_subs), "A_WEST"),
            (in_set("tc_sub", rules.h_regions) & ~in_set(raw_sub, ["SA_A"]), raw_sub),
            (in_set(raw_sub, ["SA_A"]), "SAA"),
        ],
        first_char(w1),
    )
    cc = F.col("corpcall_dec")
    cc_dec = classify(
        [
            (in_set(cc, rules.cc_dec_no_zone), cc),
            (F.col("zone") == "IEF", F.concat(cc, F.lit("_LEF"))),
        ],
        F.concat(cc, F.lit("_"), F.col("zone")),
    )
    keyed = derive_inventory_columns(tagged).withColumn("tc_sub", tc_sub)
    keyed = keyed.withColumns({"tc_region": tc_region, "cc_dec": cc_dec})
    return keyed.withColumn(
        "tc_name",
        compose_key(["tc_region", "tc_sub", "zone", "h2s", "cc_dec", "eff_lat", "spacing"]),
    )


def assign_well_groups(keyed: DataFrame, rules: WellRules = WELL_RULES) -> DataFrame:
    """Lookup group, zone group, team, frac design and district (from the sub-region
    before any recode)."""
    region = F.col("tc_region")
    tc_lookup = classify(
        [
            (in_set(region, rules.lookup_a), "A"),
            (in_set(region, rules.lookup_kfh), "KFH"),
            (in_set(region, rules.lookup_dbe), "DBE"),
        ],
        region,
    )
    tc_zone = F.when(
        in_set("zone", ["LEF", "IEF"]), F.concat(F.col("tc_lookup"), F.lit("-LOWER"))
    ).otherwise(F.concat(F.col("tc_lookup"), F.lit("-UPPER")))
    team = F.when(in_set("tc_lookup", rules.galvef_lookups), "GALVEF").otherwise("BRISEF")
    frac = classify(
        [
            (in_set(region, rules.lookup_a), rules.frac_a),
            (region == "C", rules.frac_c),
            (region == "BRISA", rules.frac_brisa),
        ],
        rules.frac_default,
    )
    district = classify(
        [(in_set("tc_sub", rules.district_east), "EAST"), (in_set("tc_sub", rules.district_south), "SOUTH")],
        "NORTH",
    )
    return keyed.withColumn("tc_lookup", tc_lookup).withColumns(
        {"tc_zone": tc_zone, "team": team, "frac_design": frac, "district": district}
    )


def assign_well_costs(grouped: DataFrame, rules: WellRules = WELL_RULES) -> DataFrame:
    """Completion uplift, water and operating costs and the sour-gas drilling cost."""
    h2s, zone = F.col("h2s") == "H2S", F.col("zone")
    brisef = F.col("team") == "BRISEF"
    return grouped.withColumns(
        {
            "intan_cmpl": F.when(h2s | (zone == "IEF"), rules.intan_cmpl_uplift).otherwise(0.0),
            "wtr_loe": F.when(brisef, rules.brisef_wtr_loe).otherwise(rules.other_wtr_loe),
            "woe": F.when(brisef, rules.brisef_woe).otherwise(rules.other_woe),
            "loe": classify(
                [(F.col("district") == "NORTH", rules.loe_north), (F.col("district") == "SOUTH", rules.loe_south)],
                rules.loe_other,
            ).cast("double"),
            "intan_drl": classify(
                [
                    ((zone == "LEF") & h2s & (F.col("tc_region") == "C"), rules.intan_drl_lef_c),
                    ((zone == "LEF") & h2s, rules.intan_drl_lef),
                    ((zone == "UEF") & h2s, rules.intan_drl_uef),
                ],
                0.0,
            ).cast("double"),
        }
    )


def name_wells(wells: DataFrame) -> DataFrame:
    """Number all well rows 1..N by scenario, region, branch and file position (binary
    text order, so ``10`` sorts before ``2``) and name each ``<scenario>_<n>``."""
    numbered = global_row_number(wells, ["scenario", "tc_region", "branch", ORDER], out="n")
    return numbered.withColumn("lease", F.concat(F.col("scenario"), F.lit("_"), F.col("n").cast("string")))


def recode_subregions(wells: DataFrame, rules: WellRules = WELL_RULES) -> DataFrame:
    """Point four sub-regions at neighbouring curves in ``tc_sub`` and ``tc_name``;
    district, costs and region keep their earlier values."""
    return wells.withColumns(
        {
            "tc_sub": replace_first_in_order("tc_sub", rules.recode),
            "tc_name": replace_first_in_order("tc_name", rules.recode),
        }
    )


def derive_wells(tagged: DataFrame, rules: WellRules = WELL_RULES) -> DataFrame:
    """Branch rows with their keys, groups and costs."""
    return assign_well_costs(assign_well_groups(derive_well_keys(tagged, rules), rules), rules)


def well_rows(raw_inventory: DataFrame, rules: WellRules = WELL_RULES, exclusive: bool = False) -> DataFrame:
    """Branch rows with keys, groups and costs, before naming and recoding."""
    return derive_wells(tag_sour_gas(clean_inventory(raw_inventory), exclusive=exclusive), rules)


def build_wells(raw_inventory: DataFrame, rules: WellRules = WELL_RULES) -> DataFrame:
    """Named, recoded wells with their file position, branch and number ``n`` kept.

    Wells are named before most of their columns are derived: naming shuffles them, and the
    cells they are derived from take less room.
    """
    tagged = tag_sour_gas(clean_inventory(raw_inventory))
    named = name_wells(derive_well_keys(tagged, rules).select(*tagged.columns, "tc_region"))
    keep = [ORDER, "branch", *[c for c in WELL_COLUMNS if c != "lease"], "n", "lease"]
    return recode_subregions(derive_wells(named, rules).select(*keep), rules)


def prepare_wells(raw_inventory: DataFrame, rules: WellRules = WELL_RULES) -> DataFrame:
    """The well table: one row per well, named, keyed and costed; lateral and spacing as text."""
    return build_wells(raw_inventory, rules).select(*WELL_COLUMNS)


def scenario_well_counts(wells: DataFrame) -> DataFrame:
    """Planned wells per scenario: the sum of ``well_count``."""
    return wells.groupBy("scenario").agg(F.sum("well_count").cast("long").alias("wells"))
