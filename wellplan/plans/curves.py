"""Curve exports to the curve catalog and the type-curve lookup table.

Labels are parsed once per distinct label (a partial aggregate shrinks the segment
rows first), every layout rule is evaluated in one pass and a label emits one row per
rule it meets.  The per-curve pivot keeps only the first seven rows of each curve with
a per-group limit applied before the shuffle, so a curve id shared by many rows never
overloads one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellplan.functions.text import (
    compose_key,
    dash_slash_to_space,
    first_char,
    matches,
    na_text,
    tokens,
    word,
)
from wellplan.operators.aggregation import pivot_positions
from wellplan.operators.cleaning import drop_incomplete
from wellplan.operators.numbering import global_row_number
from wellplan.operators.relational import fan_out
from wellplan.plans.rules import LABEL_RULES, LabelRules

PARSED_COLUMNS = ["tc_region", "tc_sub", "eff_lat", "zone", "spacing", "h2s", "cc_dec"]
CATALOG_COLUMNS = ["id", "lease", *PARSED_COLUMNS, "TEAM", "tc_name"]
KEY_PARTS = ["tc_region", "tc_sub", "zone", "h2s", "cc_dec", "eff_lat", "spacing"]
PARAMETERS = [
    "BU_Q1", "BU_T1", "BU_D1", "EXP_Q1", "EXP_T1", "EXP_D1", "HYP_T1", "HYP_B1", "HYP_D1",
    "HYP_Q4", "HYP_DMIN", "YIELD_Q1", "YIELD_Q2", "YIELD_T1", "YIELD_Q3", "YIELD_Q4",
]
LOOKUP_COLUMNS = ["tc_name", "id", *PARAMETERS]
BRISCOE_RULES = ["b1", "b2", "b3", "b4", "b5", "b6", "b7", "b8"]
GALVAN_RULES = ["g1", "g2", "g3"]
RULE_ORDER = {r: i for i, r in enumerate(BRISCOE_RULES + GALVAN_RULES, start=1)}
YIELD_KEYWORD = "OIL/GAS"
MIN_SEGMENTS = 6
MAX_SEGMENTS = 7


def join_parts(*parts: Column) -> Column:
    """Join key parts with ``_``; a null part is written ``NA``."""
    return F.concat_ws("_", *[na_text(p) for p in parts])


def complete_segments(segments: DataFrame, export: str) -> DataFrame:
    """Segment rows with a value in every column, tagged with their export."""
    return drop_incomplete(segments).withColumn("export", F.lit(export))


def combined_segments(briscoe: DataFrame, galvan: DataFrame) -> DataFrame:
    """Complete rows of both exports; ``export_order`` puts the first export first."""
    b = complete_segments(briscoe, "BRISCOE").withColumn("export_order", F.lit(0))
    g = complete_segments(galvan, "GALVAN").withColumn("export_order", F.lit(1))
    return b.unionByName(g)


def distinct_labels(complete: DataFrame) -> DataFrame:
    """Each distinct label with ``first_row``, its smallest file position."""
    return complete.groupBy("lease").agg(F.min("row_num").alias("first_row"))


def _words(labels: DataFrame) -> dict[str, Column]:
    tok = tokens(dash_slash_to_space(F.col("lease")))
    return {
        "w2": word(tok, 2), "w3": word(tok, 3), "w4": word(tok, 4), "w5": word(tok, 5),
        "w6": word(tok, 6), "w7": word(tok, 7),
        "w_1": word(tok, -1), "w_2": word(tok, -2), "w_3": word(tok, -3),
    }


def _fields(region, sub, zone, spacing, cc) -> dict[str, Column]:
    return {
        "tc_region": F.lit(region) if isinstance(region, str) else region,
        "tc_sub": sub,
        "eff_lat": F.col("w_1"),
        "zone": zone,
        "spacing": spacing,
        "h2s": F.when(F.col("lease").contains("H2S"), "H2S").otherwise("NOH2S"),
        "cc_dec": cc,
    }


def parse_briscoe_labels(labels: DataFrame, rules: LabelRules = LABEL_RULES) -> DataFrame:
    """First-export labels to key fields: one row per layout rule a label meets."""
    w = {k: F.col(k) for k in _words(labels)}
    lease = F.col("lease")

    def m(*pats: str) -> Column:
        return matches(lease, list(pats))

    is_b1, is_b2 = m(rules.areab_6), m(rules.aread_br)
    is_bd, is_saa = m(*rules.b_d_subs), m(rules.sa_a)
    is_he, is_fw, is_hw = m(rules.h_east), m(rules.f_west), m(rules.h_west)
    w2, w3, w4, w5 = w["w2"], w["w3"], w["w4"], w["w5"]
    h_pair = join_parts(w2, w3)
    table = [
        ("b1", is_b1, _fields(first_char(w2), w2, w3, w4, join_parts(F.lit(rules.areab_6_code), w3))),
        ("b2", is_b2, _fields(first_char(w2), w2, w3, w4, join_parts(w["w_2"], w3))),
        ("b3", is_bd & ~is_b1 & ~is_b2, _fields(first_char(w2), w2, w3, w4, join_parts(w["w_2"], w3))),
        ("b4", is_saa, _fields("SAA", join_parts(w4, w5), w["w6"], w["w7"], w["w_2"])),
        ("b5", is_he & ~is_saa, _fields(h_pair, h_pair, w4, w5, w["w_2"])),
        ("b6", is_fw, _fields("F_WEST", w2, w3, w4, w["w_3"])),
        ("b7", is_hw & ~is_saa, _fields(h_pair, h_pair, w4, w5, w["w_2"])),
        (
            "b8",
            ~(is_b1 | is_b2 | is_bd | is_saa | is_he | is_fw | is_hw),
            _fields(first_char(w2), w2, w3, w4, w["w_2"]),
        ),
    ]
    return _apply_label_rules(labels, table)


def parse_galvan_labels(labels: DataFrame, rules: LabelRules = LABEL_RULES) -> DataFrame:
    """Second-export labels to key fields: one row per layout rule a label meets."""
    w = {k: F.col(k) for k in _words(labels)}
    lease = F.col("lease")
    is_west = matches(lease, [rules.west])
    is_east = matches(lease, list(rules.a_east_subs))
    w2, w3, w4, w5, w_2 = w["w2"], w["w3"], w["w4"], w["w5"], w["w_2"]

    def cc(zone_word: Column) -> Column:
        # A missing third word leaves the area code missing.
        return (
            F.when(w3.isNull(), F.lit(None).cast("string"))
            .when(w3 == rules.intermediate_zone, w_2)
            .otherwise(join_parts(w_2, zone_word))
        )

    table = [
        ("g1", is_west, _fields("A_WEST", w2, w3, w4, cc(w3))),
        ("g2", is_east, _fields("A_EAST", w2, w3, w4, cc(w3))),
        ("g3", ~is_west & ~is_east, _fields(first_char(w2), w2, w4, w5, cc(w4))),
    ]
    return _apply_label_rules(labels, table)


def _apply_label_rules(labels: DataFrame, table) -> DataFrame:
    words = labels.withColumns(_words(labels))
    rules = [(cond, {"rule": F.lit(name), **fields}) for name, cond, fields in table]
    out = fan_out(words, rules, keep=[c for c in labels.columns])
    return out.select(*labels.columns, "rule", *PARSED_COLUMNS)


def parsed_labels(briscoe: DataFrame, galvan: DataFrame, rules: LabelRules = LABEL_RULES) -> DataFrame:
    """Parsed labels of both exports with ``TEAM``, ``rule`` and ``first_row``."""
    b = parse_briscoe_labels(distinct_labels(drop_incomplete(briscoe)), rules)
    g = parse_galvan_labels(distinct_labels(drop_incomplete(galvan)), rules)
    return b.withColumn("TEAM", F.lit("BRISCOE")).unionByName(g.withColumn("TEAM", F.lit("GALVAN")))


def build_curve_catalog(briscoe: DataFrame, galvan: DataFrame, rules: LabelRules = LABEL_RULES) -> DataFrame:
    """Catalog entries numbered 1..N by rule (b1..b8, g1..g3), then by the label's first
    file position; each carries the curve key ``tc_name``.  Also keeps ``rule``."""
    parsed = parsed_labels(briscoe, galvan, rules)
    rank = F.create_map(*[x for r, i in RULE_ORDER.items() for x in (F.lit(r), F.lit(i))])
    parsed = parsed.withColumns(
        {"rule_order": rank[F.col("rule")], "tc_name": compose_key(KEY_PARTS)}
    )
    numbered = global_row_number(parsed, ["rule_order", "first_row"], out="id")
    return numbered.select(*CATALOG_COLUMNS, "rule", "first_row")


def catalog_table(catalog: DataFrame) -> DataFrame:
    return catalog.select(*CATALOG_COLUMNS)


def extract_curve_parameters(briscoe: DataFrame, galvan: DataFrame) -> DataFrame:
    """One row of decline and yield parameters per curve id.

    Complete rows of the first export come before those of the second, each in file
    order; rows 2-5 give the build-up, exponential and hyperbolic segments, rows 6-7 the
    yields when row 6 is an ``OIL/GAS`` line (else the yields are 0).  A curve with
    fewer than six complete rows is an error.
    """
    segs = combined_segments(briscoe, galvan)
    cells = {
        "lease": (1, "lease"),
        "BU_Q1": (2, "q_start"), "BU_T1": (2, "duration"), "BU_D1": (2, "decline"),
        "EXP_Q1": (3, "q_start"), "EXP_T1": (3, "duration"), "EXP_D1": (3, "decline"),
        "HYP_T1": (4, "duration"), "HYP_B1": (4, "b_factor"), "HYP_D1": (4, "decline"),
        "HYP_Q4": (5, "q_end"), "HYP_DMIN": (5, "decline"),
        "_kw6": (6, "keyword"),
        "YIELD_Q1": (6, "q_start"), "YIELD_Q2": (6, "q_end"), "YIELD_T1": (6, "duration"),
        "YIELD_Q3": (7, "q_start"), "YIELD_Q4": (7, "q_end"),
    }
    wide = pivot_positions(segs, "propnum", ["export_order", "row_num"], cells, MAX_SEGMENTS)
    short = F.col("_rows") < MIN_SEGMENTS
    message = F.concat(
        F.lit("curve "), F.col("propnum"), F.lit(f" has fewer than {MIN_SEGMENTS} complete segment rows")
    )
    checked = wide.filter(F.assert_true(~short, message).isNull())
    is_yield = F.coalesce(F.col("_kw6") == YIELD_KEYWORD, F.lit(False))
    yields = {
        c: F.when(is_yield, F.col(c)).otherwise(F.lit(0.0))
        for c in ["YIELD_Q1", "YIELD_Q2", "YIELD_T1", "YIELD_Q3", "YIELD_Q4"]
    }
    return checked.withColumns(yields).select("propnum", "lease", *PARAMETERS)


def curve_parameters_with_catalog(parameters: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every curve with each catalog entry of its label; a curve without one appears
    once with null ``id`` and ``tc_name``."""
    entries = catalog.select("lease", "id", "tc_name")
    joined = parameters.join(entries, "lease", "left")
    return joined.select("propnum", "lease", "id", "tc_name", *PARAMETERS)


def build_curve_lookup(parameters: DataFrame, catalog: DataFrame) -> DataFrame:
    """The type-curve lookup: curve parameters per catalog entry of the curve's label,
    complete rows only."""
    entries = catalog.select("lease", "id", "tc_name")
    joined = parameters.join(entries, "lease", "inner").select(*LOOKUP_COLUMNS)
    return drop_incomplete(joined)
