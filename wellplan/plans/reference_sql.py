"""Reference SQL (DuckDB dialect) for the queries.

Written independently of the Spark code and in the most literal form: one ``UNION
ALL`` branch per rule, plain ``row_number()`` windows, correlated minimums.  The tables
are expected as views named like the stored tables.  Tests compare each Spark query with
the statement of the same name.
"""

from __future__ import annotations

# ---------------------------------------------------------------- shared fragments

_TEXT = r"regexp_replace({c}, '\s+|-|/', ' ', 'g')"


def _clean(c: str, expr: str | None = None) -> str:
    return _TEXT.format(c=expr or c) + f" AS {c}"


INVENTORY_COLUMNS = [
    "row_num", "scenario", "scenario_uid", "spacing_name", "tc_sub_region", "lower_upper",
    "stick_map", "corpcall_dec", "lateral_bin", "edited_at", "notes",
]
_INVENTORY_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in INVENTORY_COLUMNS)

CLEANED_CELLS_SELECT = ",\n  ".join(
    ["row_num"]
    + [
        _clean(c, "CAST(stick_map AS VARCHAR)") if c == "stick_map"
        else _clean(c, "strftime(edited_at, '%Y-%m-%d %H:%M:%S')") if c == "edited_at"
        else _clean(c)
        for c in INVENTORY_COLUMNS[1:]
    ]
)

WELL_CTES = f"""
clean AS (
  SELECT {CLEANED_CELLS_SELECT}
  FROM well_inventory WHERE {_INVENTORY_COMPLETE}
),
branches AS (
  SELECT *, 1 AS branch, 'H2S' AS h2s FROM clean
   WHERE contains(tc_sub_region, 'H2S') AND NOT contains(spacing_name, 'INT')
  UNION ALL
  SELECT *, 2 AS branch, 'NOH2S' AS h2s FROM clean WHERE NOT contains(tc_sub_region, 'H2S')
  UNION ALL
  SELECT *, 3 AS branch, 'NOH2S' AS h2s FROM clean WHERE contains(spacing_name, 'INT')
),
k1 AS (
  SELECT *, CASE WHEN contains(spacing_name, 'INT') THEN 'INT' ELSE lower_upper END AS reservoir
  FROM branches
),
k2 AS (
  SELECT *,
    CASE WHEN reservoir = 'LOWER' THEN 'LEF' WHEN reservoir = 'INT' THEN 'IEF' ELSE 'UEF' END AS zone,
    stick_map AS spacing, lateral_bin AS eff_lat, CAST(1 AS BIGINT) AS well_count,
    CASE WHEN tc_sub_region = 'SA_A' THEN 'H_WEST' WHEN tc_sub_region = 'D' THEN 'D0'
         ELSE split_part(tc_sub_region, ' ', 1) END AS tc_sub
  FROM k1
),
k3 AS (
  SELECT *,
    CASE WHEN tc_sub IN ('A4E', 'A6E', 'A10E') THEN 'A_EAST'
         WHEN tc_sub IN ('A2W', 'A4W', 'A6W') THEN 'A_WEST'
         WHEN tc_sub IN ('H_EAST', 'H_WEST') AND tc_sub_region <> 'SA_A' THEN tc_sub_region
         WHEN tc_sub_region = 'SA_A' THEN 'SAA'
         ELSE substr(split_part(tc_sub_region, ' ', 1), 1, 1) END AS tc_region,
    CASE WHEN corpcall_dec IN ('AREAE', 'AREAF', 'AREAG', 'AREAK', 'AREAHJ') THEN corpcall_dec
         WHEN zone = 'IEF' THEN corpcall_dec || '_LEF'
         ELSE corpcall_dec || '_' || zone END AS cc_dec
  FROM k2
),
keyed AS (
  SELECT *, tc_region || '_' || tc_sub || '_' || zone || '_' || h2s || '_' || cc_dec || '_'
            || eff_lat || '_' || spacing AS tc_name
  FROM k3
),
grouped1 AS (
  SELECT *,
    CASE WHEN tc_region IN ('A_WEST', 'A_EAST') THEN 'A'
         WHEN tc_region IN ('SAA', 'H_EAST', 'H_WEST', 'F', 'K') THEN 'KFH'
         WHEN tc_region IN ('D', 'B', 'E') THEN 'DBE'
         ELSE tc_region END AS tc_lookup
  FROM keyed
),
grouped AS (
  SELECT *,
    CASE WHEN zone IN ('LEF', 'IEF') THEN tc_lookup || '-LOWER' ELSE tc_lookup || '-UPPER' END AS tc_zone,
    CASE WHEN tc_lookup IN ('A', 'C') THEN 'GALVEF' ELSE 'BRISEF' END AS team,
    CASE WHEN tc_region IN ('A_WEST', 'A_EAST') THEN 'SW_420_FULL_PRIME'
         WHEN tc_region = 'C' THEN 'SW_340_FULL_PRIME'
         WHEN tc_region = 'BRISA' THEN 'SSW_525_FULL_PRIME'
         ELSE 'SW_540_FULL_PRIME' END AS frac_design,
    CASE WHEN tc_sub IN ('A10E', 'A12', 'A2', 'A20', 'A40', 'A4W', 'A6E', 'C2') THEN 'EAST'
         WHEN tc_sub IN ('B10', 'B20', 'B3', 'B40', 'C0', 'C20', 'C7', 'D0') THEN 'SOUTH'
         ELSE 'NORTH' END AS district
  FROM grouped1
),
costed AS (
  SELECT *,
    CAST(CASE WHEN h2s = 'H2S' OR zone = 'IEF' THEN 200 ELSE 0 END AS DOUBLE) AS intan_cmpl,
    CAST(CASE WHEN team = 'BRISEF' THEN 2.08 ELSE 3.15 END AS DOUBLE) AS wtr_loe,
    CAST(CASE WHEN team = 'BRISEF' THEN 657 ELSE 421 END AS DOUBLE) AS woe,
    CAST(CASE WHEN district = 'NORTH' THEN 4867 WHEN district = 'SOUTH' THEN 4536 ELSE 4044 END AS DOUBLE) AS loe,
    CAST(CASE WHEN zone = 'LEF' AND h2s = 'H2S' AND tc_region = 'C' THEN 0.27
              WHEN zone = 'LEF' AND h2s = 'H2S' THEN 0.50
              WHEN zone = 'UEF' AND h2s = 'H2S' THEN 0.31
              ELSE 0 END AS DOUBLE) AS intan_drl
  FROM grouped
),
named AS (
  SELECT *, row_number() OVER (ORDER BY scenario, tc_region, branch, row_num) AS n
  FROM costed
),
recoded AS (
  SELECT * REPLACE (
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(tc_sub,
      'A6W', 'A4W'), 'A2W', 'A6W'), 'A6E', 'A10E'), 'A4E', 'A6E') AS tc_sub,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(tc_name,
      'A6W', 'A4W'), 'A2W', 'A6W'), 'A6E', 'A10E'), 'A4E', 'A6E') AS tc_name),
    scenario || '_' || CAST(n AS VARCHAR) AS lease
  FROM named
)"""

WELL_SELECT = """lease, scenario, scenario_uid, tc_name, reservoir, zone, tc_region, tc_sub, h2s,
  cc_dec, eff_lat, spacing, well_count, tc_lookup, tc_zone, team, frac_design, intan_cmpl,
  district, wtr_loe, woe, loe, intan_drl"""

SEGMENT_COLUMNS = [
    "row_num", "propnum", "lease", "keyword", "q_start", "q_end", "q_unit", "duration",
    "t_unit", "b_factor", "decline", "d_unit", "method",
]
_SEG_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in SEGMENT_COLUMNS)


def _label_rows(rule: str, cond: str, region: str, sub: str, zone: str, spacing: str, cc: str, src: str) -> str:
    return f"""  SELECT lease, first_row, '{rule}' AS rule, {region} AS tc_region, {sub} AS tc_sub,
    t[-1] AS eff_lat, {zone} AS zone, {spacing} AS spacing,
    CASE WHEN contains(lease, 'H2S') THEN 'H2S' ELSE 'NOH2S' END AS h2s, {cc} AS cc_dec
  FROM {src} WHERE {cond}"""


def _na(x: str) -> str:
    return f"coalesce({x}, 'NA')"


_B_ANY = "regexp_matches(lease, 'B3|B10|B20|B40|D0')"
_B1 = "regexp_matches(lease, 'AREAB_6.0')"
_B2 = "regexp_matches(lease, 'AREAD_BR_3.7')"
_SAA = "regexp_matches(lease, 'SA A')"
_HE = "regexp_matches(lease, 'H-EAST')"
_FW = "regexp_matches(lease, 'F-WEST')"
_HW = "regexp_matches(lease, 'H-WEST')"

BRISCOE_LABEL_ROWS = "\n  UNION ALL\n".join(
    [
        _label_rows("b1", _B1, "substr(t[2], 1, 1)", "t[2]", "t[3]", "t[4]", f"'AREAB_6_' || {_na('t[3]')}", "btok"),
        _label_rows("b2", _B2, "substr(t[2], 1, 1)", "t[2]", "t[3]", "t[4]", f"{_na('t[-2]')} || '_' || {_na('t[3]')}", "btok"),
        _label_rows("b3", f"{_B_ANY} AND NOT {_B1} AND NOT {_B2}", "substr(t[2], 1, 1)", "t[2]", "t[3]", "t[4]",
                    f"{_na('t[-2]')} || '_' || {_na('t[3]')}", "btok"),
        _label_rows("b4", _SAA, "'SAA'", f"{_na('t[4]')} || '_' || {_na('t[5]')}", "t[6]", "t[7]", "t[-2]", "btok"),
        _label_rows("b5", f"{_HE} AND NOT {_SAA}", f"{_na('t[2]')} || '_' || {_na('t[3]')}",
                    f"{_na('t[2]')} || '_' || {_na('t[3]')}", "t[4]", "t[5]", "t[-2]", "btok"),
        _label_rows("b6", _FW, "'F_WEST'", "t[2]", "t[3]", "t[4]", "t[-3]", "btok"),
        _label_rows("b7", f"{_HW} AND NOT {_SAA}", f"{_na('t[2]')} || '_' || {_na('t[3]')}",
                    f"{_na('t[2]')} || '_' || {_na('t[3]')}", "t[4]", "t[5]", "t[-2]", "btok"),
        _label_rows("b8", f"NOT ({_B1} OR {_B2} OR {_B_ANY} OR {_SAA} OR {_HE} OR {_FW} OR {_HW})",
                    "substr(t[2], 1, 1)", "t[2]", "t[3]", "t[4]", "t[-2]", "btok"),
    ]
)

_GW = "regexp_matches(lease, 'W')"
_GE = "regexp_matches(lease, 'A12E|A10E|A8E|A6E|A4E')"


def _g_cc(zone_word: str) -> str:
    return (
        f"CASE WHEN t[3] IS NULL THEN NULL WHEN t[3] = 'IEF' THEN t[-2] "
        f"ELSE {_na('t[-2]')} || '_' || {_na(zone_word)} END"
    )


GALVAN_LABEL_ROWS = "\n  UNION ALL\n".join(
    [
        _label_rows("g1", _GW, "'A_WEST'", "t[2]", "t[3]", "t[4]", _g_cc("t[3]"), "gtok"),
        _label_rows("g2", _GE, "'A_EAST'", "t[2]", "t[3]", "t[4]", _g_cc("t[3]"), "gtok"),
        _label_rows("g3", f"NOT {_GW} AND NOT {_GE}", "substr(t[2], 1, 1)", "t[2]", "t[4]", "t[5]", _g_cc("t[4]"), "gtok"),
    ]
)

CURVE_CTES = f"""
bc AS (SELECT * FROM curve_segments_briscoe WHERE {_SEG_COMPLETE}),
gc AS (SELECT * FROM curve_segments_galvan WHERE {_SEG_COMPLETE}),
btok AS (
  SELECT lease, min(row_num) AS first_row, string_split(translate(lease, '-/', '  '), ' ') AS t
  FROM bc GROUP BY lease
),
gtok AS (
  SELECT lease, min(row_num) AS first_row, string_split(translate(lease, '-/', '  '), ' ') AS t
  FROM gc GROUP BY lease
),
bparsed AS (
{BRISCOE_LABEL_ROWS}
),
gparsed AS (
{GALVAN_LABEL_ROWS}
),
parsed AS (
  SELECT *, 'BRISCOE' AS TEAM, CAST(substr(rule, 2) AS INTEGER) AS rule_order FROM bparsed
  UNION ALL
  SELECT *, 'GALVAN' AS TEAM, 8 + CAST(substr(rule, 2) AS INTEGER) AS rule_order FROM gparsed
),
catalog AS (
  SELECT row_number() OVER (ORDER BY rule_order, first_row) AS id, lease, tc_region, tc_sub,
    eff_lat, zone, spacing, h2s, cc_dec, TEAM,
    {_na('tc_region')} || '_' || {_na('tc_sub')} || '_' || {_na('zone')} || '_' || {_na('h2s')} || '_'
      || {_na('cc_dec')} || '_' || {_na('eff_lat')} || '_' || {_na('spacing')} AS tc_name,
    rule, first_row
  FROM parsed
),
segs AS (
  SELECT 0 AS export_order, * FROM bc
  UNION ALL
  SELECT 1 AS export_order, * FROM gc
),
positioned AS (
  SELECT *, row_number() OVER (PARTITION BY propnum ORDER BY export_order, row_num) AS k FROM segs
),
pivoted AS (
  SELECT propnum,
    max(CASE WHEN k = 1 THEN lease END) AS lease,
    max(CASE WHEN k = 2 THEN q_start END) AS BU_Q1,
    max(CASE WHEN k = 2 THEN duration END) AS BU_T1,
    max(CASE WHEN k = 2 THEN decline END) AS BU_D1,
    max(CASE WHEN k = 3 THEN q_start END) AS EXP_Q1,
    max(CASE WHEN k = 3 THEN duration END) AS EXP_T1,
    max(CASE WHEN k = 3 THEN decline END) AS EXP_D1,
    max(CASE WHEN k = 4 THEN duration END) AS HYP_T1,
    max(CASE WHEN k = 4 THEN b_factor END) AS HYP_B1,
    max(CASE WHEN k = 4 THEN decline END) AS HYP_D1,
    max(CASE WHEN k = 5 THEN q_end END) AS HYP_Q4,
    max(CASE WHEN k = 5 THEN decline END) AS HYP_DMIN,
    max(CASE WHEN k = 6 THEN keyword END) AS kw6,
    max(CASE WHEN k = 6 THEN q_start END) AS y1,
    max(CASE WHEN k = 6 THEN q_end END) AS y2,
    max(CASE WHEN k = 6 THEN duration END) AS y3,
    max(CASE WHEN k = 7 THEN q_start END) AS y4,
    max(CASE WHEN k = 7 THEN q_end END) AS y5
  FROM positioned GROUP BY propnum
),
params AS (
  SELECT propnum, lease, BU_Q1, BU_T1, BU_D1, EXP_Q1, EXP_T1, EXP_D1, HYP_T1, HYP_B1, HYP_D1,
    HYP_Q4, HYP_DMIN,
    CASE WHEN kw6 = 'OIL/GAS' THEN y1 ELSE 0.0 END AS YIELD_Q1,
    CASE WHEN kw6 = 'OIL/GAS' THEN y2 ELSE 0.0 END AS YIELD_Q2,
    CASE WHEN kw6 = 'OIL/GAS' THEN y3 ELSE 0.0 END AS YIELD_T1,
    CASE WHEN kw6 = 'OIL/GAS' THEN y4 ELSE 0.0 END AS YIELD_Q3,
    CASE WHEN kw6 = 'OIL/GAS' THEN y5 ELSE 0.0 END AS YIELD_Q4
  FROM pivoted
)"""

PARAMETER_LIST = """BU_Q1, BU_T1, BU_D1, EXP_Q1, EXP_T1, EXP_D1, HYP_T1, HYP_B1, HYP_D1, HYP_Q4, HYP_DMIN,
  YIELD_Q1, YIELD_Q2, YIELD_T1, YIELD_Q3, YIELD_Q4"""

_NUM = r"'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$'"


def _number(x: str) -> str:
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_matches({t}, {_NUM}) THEN TRY_CAST({t} AS DOUBLE) END"


PLACED_CTES = f"""{WELL_CTES},
{CURVE_CTES},
slots AS (
  SELECT propnum AS PROPNUM, row_number() OVER (ORDER BY propnum) AS n
  FROM property_master WHERE corp_ryder = 'RM'
),
placed AS (
  SELECT w.*, CAST((SELECT min(c.id) FROM catalog c WHERE c.tc_name = w.tc_name) AS VARCHAR) AS id,
    s.PROPNUM, {_number('w.eff_lat')} AS eff_lat_num, {_number('w.spacing')} AS spacing_num
  FROM recoded w LEFT JOIN slots s ON s.n = w.n
),
updated AS (
  SELECT p.propnum, p.corp_ryder,
    CASE WHEN w.PROPNUM IS NULL THEN p.lease ELSE w.lease END AS lease,
    CASE WHEN w.PROPNUM IS NULL THEN p.corp9 ELSE w.scenario_uid END AS corp9,
    CASE WHEN w.PROPNUM IS NULL THEN p.corp10 ELSE 'UPSIDE' END AS corp10,
    CASE WHEN w.PROPNUM IS NULL THEN p.corp11 ELSE w.h2s END AS corp11,
    CASE WHEN w.PROPNUM IS NULL THEN p.corp12 ELSE w.id END AS corp12,
    CASE WHEN w.PROPNUM IS NULL THEN p.corp13 ELSE w.scenario END AS corp13,
    CASE WHEN w.PROPNUM IS NULL THEN p.corp14 ELSE w.tc_name END AS corp14,
    CASE WHEN w.PROPNUM IS NULL THEN p.corp15 ELSE w.tc_zone END AS corp15,
    CASE WHEN w.PROPNUM IS NULL THEN p.team ELSE w.team END AS team,
    CASE WHEN w.PROPNUM IS NULL THEN p.zone ELSE w.zone END AS zone,
    CASE WHEN w.PROPNUM IS NULL THEN p.type_curve_region ELSE w.zone END AS type_curve_region,
    CASE WHEN w.PROPNUM IS NULL THEN p.type_curve_subregion ELSE w.tc_sub END AS type_curve_subregion,
    CASE WHEN w.PROPNUM IS NULL THEN p.corpcall_dec ELSE w.cc_dec END AS corpcall_dec,
    CASE WHEN w.PROPNUM IS NULL THEN p.frac_design ELSE w.frac_design END AS frac_design,
    CASE WHEN w.PROPNUM IS NULL THEN p.district ELSE w.district END AS district,
    CASE WHEN w.PROPNUM IS NULL THEN p.eff_lat ELSE w.eff_lat_num END AS eff_lat,
    CASE WHEN w.PROPNUM IS NULL THEN p.well_spacing_plan_view ELSE w.spacing_num END AS well_spacing_plan_view,
    CASE WHEN w.PROPNUM IS NULL THEN p.loe ELSE w.loe END AS loe,
    CASE WHEN w.PROPNUM IS NULL THEN p.woe ELSE w.woe END AS woe,
    CASE WHEN w.PROPNUM IS NULL THEN p.wtr_loe1 ELSE w.wtr_loe END AS wtr_loe1,
    CASE WHEN w.PROPNUM IS NULL THEN p.wtr_loe2 ELSE w.wtr_loe END AS wtr_loe2,
    CASE WHEN w.PROPNUM IS NULL THEN p.intan_cmpl ELSE w.intan_cmpl END AS intan_cmpl,
    CASE WHEN w.PROPNUM IS NULL THEN p.intan_drl ELSE w.intan_drl END AS intan_drl,
    p.oil_dif_date, p.date_comp, p.first_prod, p.inc_end_date, p.prop_spud, p.prop_cmpl,
    p.prop_sales, p.prop_tbg, p.prop_al, p.last_update_date
  FROM property_master p LEFT JOIN placed w ON w.PROPNUM = p.propnum
)"""

PLACED_SELECT = """scenario, scenario_uid, tc_name, reservoir, zone, tc_region, tc_sub, h2s, cc_dec,
  eff_lat_num AS eff_lat, spacing_num AS spacing, well_count, tc_lookup, tc_zone, team,
  frac_design, intan_cmpl, district, wtr_loe, woe, loe, intan_drl, lease, id, PROPNUM"""

PROPERTY_COLUMNS = """propnum, corp_ryder, lease, corp9, corp10, corp11, corp12, corp13, corp14,
  corp15, team, zone, type_curve_region, type_curve_subregion, corpcall_dec, frac_design,
  district, eff_lat, well_spacing_plan_view, loe, woe, wtr_loe1, wtr_loe2, intan_cmpl,
  intan_drl, oil_dif_date, date_comp, first_prod, inc_end_date, prop_spud, prop_cmpl,
  prop_sales, prop_tbg, prop_al, last_update_date"""

# ---------------------------------------------------------------- inventory

DROP_INCOMPLETE_INVENTORY_SQL = f"SELECT * FROM well_inventory WHERE {_INVENTORY_COMPLETE}"

SCAN_INVENTORY_EXPORT_SQL = "SELECT * FROM well_inventory"

CLEAN_INVENTORY_CELLS_SQL = f"SELECT {CLEANED_CELLS_SELECT} FROM well_inventory"

INVENTORY_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS rows FROM well_inventory"
    for c in INVENTORY_COLUMNS
)

INVENTORY_OUTSIDE_WEST_SET_SQL = """SELECT row_num, tc_sub_region FROM well_inventory
WHERE tc_sub_region IS NULL OR tc_sub_region NOT IN ('A2W', 'A4W', 'A6W')"""

CAST_INVENTORY_NUMBERS_SQL = f"""SELECT row_num, lateral_bin, {_number('lateral_bin')} AS lateral_num,
  CAST(stick_map AS DOUBLE) AS spacing_num
FROM well_inventory"""

_ALL_BUT_ROW = ", ".join(INVENTORY_COLUMNS[1:])

DUPLICATE_INVENTORY_ROWS_SQL = f"""SELECT min(row_num) AS first_row, scenario, scenario_uid, count(*) AS copies
FROM well_inventory GROUP BY {_ALL_BUT_ROW} HAVING count(*) >= 2"""

LATE_INVENTORY_EDITS_SQL = """WITH e AS (
  SELECT row_num, edited_at,
    max(edited_at) OVER (ORDER BY row_num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM well_inventory WHERE edited_at IS NOT NULL
)
SELECT row_num, edited_at, epoch_us(prior) - epoch_us(edited_at) AS lag_us FROM e WHERE prior > edited_at"""

SPACING_NAME_MISMATCHES_SQL = """SELECT * FROM (
  SELECT row_num, scenario, spacing_name, stick_map,
    TRY_CAST(NULLIF(regexp_extract(spacing_name, '([0-9]+)[^0-9]*$', 1), '') AS BIGINT) AS name_spacing
  FROM well_inventory
) WHERE stick_map <> name_spacing"""

QUARANTINE_INCOMPLETE_INVENTORY_SQL = (
    "SELECT row_num, scenario, scenario_uid, list_filter(["
    + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in INVENTORY_COLUMNS)
    + f"], lambda x: x IS NOT NULL) AS null_columns FROM well_inventory WHERE NOT ({_INVENTORY_COMPLETE})"
)

DERIVE_INVENTORY_COLUMNS_SQL = f"""WITH {WELL_CTES.split('branches AS')[0].rstrip().rstrip(',')}
SELECT row_num,
  CASE WHEN contains(spacing_name, 'INT') THEN 'INT' ELSE lower_upper END AS reservoir,
  CASE WHEN contains(spacing_name, 'INT') THEN 'IEF' WHEN lower_upper = 'LOWER' THEN 'LEF' ELSE 'UEF' END AS zone,
  stick_map AS spacing, lateral_bin AS eff_lat, CAST(1 AS BIGINT) AS well_count
FROM clean"""

SCENARIO_INVENTORY_PROFILE_SQL = f"""WITH {WELL_CTES},
lines AS (
  SELECT scenario, count(*) AS lines, count(*) FILTER (WHERE {_INVENTORY_COMPLETE}) AS complete
  FROM well_inventory GROUP BY scenario
),
rep AS (
  SELECT scenario, sum(c - 1) AS repeats FROM (
    SELECT scenario, count(*) AS c FROM well_inventory GROUP BY {_ALL_BUT_ROW}
  ) GROUP BY scenario
),
wl AS (SELECT scenario, count(*) AS wells FROM costed GROUP BY scenario)
SELECT l.scenario, l.lines, l.complete, coalesce(r.repeats, 0)::BIGINT AS repeats,
  coalesce(w.wells, 0)::BIGINT AS wells
FROM lines l
LEFT JOIN rep r ON r.scenario IS NOT DISTINCT FROM l.scenario
LEFT JOIN wl w ON w.scenario = regexp_replace(l.scenario, '\\s+|-|/', ' ', 'g')"""

SOUR_GAS_BRANCH_COUNTS_SQL = f"""WITH {WELL_CTES},
per_row AS (SELECT row_num, count(*) AS nb FROM branches GROUP BY row_num)
SELECT b.scenario, b.branch, count(*) AS wells, count(*) FILTER (WHERE p.nb > 1) AS doubled
FROM branches b JOIN per_row p USING (row_num) GROUP BY b.scenario, b.branch"""

# ---------------------------------------------------------------- wells

TAG_SOUR_GAS_SQL = f"WITH {WELL_CTES} SELECT row_num, branch, h2s FROM branches"

TAG_SOUR_GAS_EXCLUSIVE_SQL = f"""WITH {WELL_CTES.split('branches AS')[0].rstrip().rstrip(',')}
SELECT row_num,
  CASE WHEN contains(tc_sub_region, 'H2S') AND NOT contains(spacing_name, 'INT') THEN 1
       WHEN NOT contains(tc_sub_region, 'H2S') THEN 2 ELSE 3 END AS branch,
  CASE WHEN contains(tc_sub_region, 'H2S') AND NOT contains(spacing_name, 'INT') THEN 'H2S' ELSE 'NOH2S' END AS h2s
FROM clean"""

DERIVE_WELL_KEYS_SQL = f"""WITH {WELL_CTES}
SELECT row_num, branch, reservoir, zone, tc_sub, tc_region, cc_dec, eff_lat, spacing, well_count, tc_name
FROM keyed"""

ASSIGN_WELL_GROUPS_SQL = f"""WITH {WELL_CTES}
SELECT row_num, branch, tc_lookup, tc_zone, team, frac_design, district FROM grouped"""

ASSIGN_WELL_COSTS_SQL = f"""WITH {WELL_CTES}
SELECT row_num, branch, intan_cmpl, wtr_loe, woe, loe, intan_drl FROM costed"""

NAME_WELLS_SQL = f"""WITH {WELL_CTES}
SELECT row_num, branch, n, scenario || '_' || CAST(n AS VARCHAR) AS lease FROM named"""

RECODE_SUBREGIONS_SQL = f"WITH {WELL_CTES} SELECT row_num, branch, tc_sub, tc_name FROM recoded"

SUBREGION_RECODE_AUDIT_SQL = f"""WITH {WELL_CTES}
SELECT k.tc_sub AS old_sub, r.tc_sub AS new_sub, count(*) AS wells
FROM named k JOIN recoded r USING (row_num, branch)
WHERE k.tc_sub <> r.tc_sub GROUP BY k.tc_sub, r.tc_sub"""

PREPARE_WELLS_SQL = f"WITH {WELL_CTES} SELECT {WELL_SELECT} FROM recoded"

SCENARIO_WELL_COUNTS_SQL = f"WITH {WELL_CTES} SELECT scenario, sum(well_count) AS wells FROM recoded GROUP BY scenario"

STREAM_SCENARIO_WELL_COUNTS_SQL = SCENARIO_WELL_COUNTS_SQL

NUMBER_WELLS_WITHIN_SCENARIO_SQL = f"""WITH {WELL_CTES},
p AS (SELECT lease, scenario, row_number() OVER (PARTITION BY scenario ORDER BY n) AS pos FROM recoded)
SELECT lease, scenario, pos, scenario || '_' || CAST(pos AS VARCHAR) AS well_name FROM p"""

TC_NAME_WELL_DEMAND_SQL = f"""WITH {WELL_CTES}
SELECT scenario, tc_name, count(*) AS wells, count(*) FILTER (WHERE h2s = 'H2S') AS h2s_wells
FROM recoded GROUP BY scenario, tc_name"""

TEAM_WELL_COUNTS_SQL = f"""WITH {WELL_CTES}
SELECT scenario, team, count(*) AS wells, sum(intan_cmpl) AS intan_cmpl_sum, sum(intan_drl) AS intan_drl_sum
FROM recoded GROUP BY scenario, team"""

# ---------------------------------------------------------------- curves

PARSE_BRISCOE_LABELS_SQL = f"""WITH {CURVE_CTES}
SELECT lease, rule, tc_region, tc_sub, eff_lat, zone, spacing, h2s, cc_dec FROM bparsed"""

PARSE_GALVAN_LABELS_SQL = f"""WITH {CURVE_CTES}
SELECT lease, rule, tc_region, tc_sub, eff_lat, zone, spacing, h2s, cc_dec FROM gparsed"""

BUILD_CURVE_CATALOG_SQL = f"""WITH {CURVE_CTES}
SELECT id, lease, tc_region, tc_sub, eff_lat, zone, spacing, h2s, cc_dec, TEAM, tc_name FROM catalog"""

EXTRACT_CURVE_PARAMETERS_SQL = f"WITH {CURVE_CTES} SELECT propnum, lease, {PARAMETER_LIST} FROM params"

BUILD_CURVE_LOOKUP_SQL = f"""WITH {CURVE_CTES},
j AS (
  SELECT c.tc_name, c.id, {', '.join('p.' + x.strip() for x in PARAMETER_LIST.split(','))}
  FROM params p LEFT JOIN catalog c ON c.lease = p.lease
)
SELECT * FROM j WHERE {' AND '.join(x.strip() + ' IS NOT NULL' for x in ('tc_name, id, ' + PARAMETER_LIST).split(','))}"""

BUILD_CURVE_TABLES_SQL = BUILD_CURVE_LOOKUP_SQL

CURVE_PARAMETERS_WITH_CATALOG_SQL = f"""WITH {CURVE_CTES}
SELECT p.propnum, p.lease, c.id, c.tc_name, {', '.join('p.' + x.strip() for x in PARAMETER_LIST.split(','))}
FROM params p LEFT JOIN catalog c ON c.lease = p.lease"""

LOOKUP_NULL_COUNTS_SQL = f"WITH {CURVE_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM params"
    for c in ["lease", *[x.strip() for x in PARAMETER_LIST.split(",")]]
)

CURVE_PARAMETER_RANGES_SQL = f"WITH {CURVE_CTES}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS parameter, count(*) AS curves, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
  count(*) FILTER (WHERE {c} < 0) AS negatives, min({c}) AS min, max({c}) AS max, avg({c}) AS mean
FROM params"""
    for c in [p.strip() for p in PARAMETER_LIST.split(",")]
)

LABEL_TOKENS_SQL = f"""WITH {CURVE_CTES},
labels AS (
  SELECT DISTINCT 'BRISCOE' AS export, lease FROM bc
  UNION
  SELECT DISTINCT 'GALVAN' AS export, lease FROM gc
)
SELECT export, lease, string_split(translate(lease, '-/', '  '), ' ') AS tokens,
  CAST(len(string_split(translate(lease, '-/', '  '), ' ')) AS INTEGER) AS n_tokens
FROM labels"""

LABELS_MATCHING_PATTERNS_SQL = """SELECT DISTINCT export, lease FROM (
  SELECT 'BRISCOE' AS export, lease FROM curve_segments_briscoe
  UNION ALL
  SELECT 'GALVAN' AS export, lease FROM curve_segments_galvan
) WHERE (regexp_matches(lease, 'H-EAST') OR regexp_matches(lease, 'H-WEST'))
  AND NOT regexp_matches(lease, 'SA A')"""

DISTINCT_LABELS_FIRST_SEEN_SQL = f"""WITH {CURVE_CTES},
l AS (
  SELECT 'BRISCOE' AS export, lease, min(row_num) AS first_row, count(DISTINCT propnum) AS curves FROM bc GROUP BY lease
  UNION ALL
  SELECT 'GALVAN' AS export, lease, min(row_num) AS first_row, count(DISTINCT propnum) AS curves FROM gc GROUP BY lease
)
SELECT export, lease, first_row, row_number() OVER (PARTITION BY export ORDER BY first_row) AS rank, curves FROM l"""

_SEG_COMPLETE_FLAG = f"CASE WHEN {_SEG_COMPLETE} THEN 1 ELSE 0 END"

CURVES_FAILING_SEGMENT_CHECK_SQL = f"""WITH s AS (
  SELECT propnum, {_SEG_COMPLETE_FLAG} AS ok FROM curve_segments_briscoe
  UNION ALL
  SELECT propnum, {_SEG_COMPLETE_FLAG} AS ok FROM curve_segments_galvan
),
c AS (SELECT propnum, count(*) AS n_raw, sum(ok)::BIGINT AS n_complete FROM s GROUP BY propnum)
SELECT propnum, n_raw, n_complete, n_complete < 6 AS short FROM c
WHERE n_complete < 7 OR n_complete <> n_raw"""

QUARANTINE_INCOMPLETE_SEGMENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{e}' AS export, row_num, propnum, list_filter(["
    + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in SEGMENT_COLUMNS)
    + f"], lambda x: x IS NOT NULL) AS null_columns FROM {t} WHERE NOT ({_SEG_COMPLETE})"
    for e, t in (("BRISCOE", "curve_segments_briscoe"), ("GALVAN", "curve_segments_galvan"))
)

LOAD_CURVE_SEGMENTS_SQL = f"""WITH {CURVE_CTES},
s AS (
  SELECT 0 AS o, 'BRISCOE' AS export, * FROM bc
  UNION ALL
  SELECT 1 AS o, 'GALVAN' AS export, * FROM gc
)
SELECT row_number() OVER (ORDER BY o, row_num) AS seq, export, {', '.join(SEGMENT_COLUMNS)} FROM s"""

CURVE_RULE_OVERLAPS_SQL = f"""WITH {CURVE_CTES}
SELECT TEAM, lease, count(*) AS n_rules, min(id) AS min_id, max(id) AS max_id
FROM catalog GROUP BY TEAM, lease HAVING count(*) >= 2"""

DUPLICATE_CURVE_KEYS_SQL = f"""WITH {CURVE_CTES}
SELECT tc_name, count(*) AS entries, min(id) AS min_id, count(DISTINCT lease) AS labels
FROM catalog GROUP BY tc_name HAVING count(*) >= 2"""

LABEL_RULE_COUNTS_SQL = f"""WITH {CURVE_CTES},
segl AS (
  SELECT 'BRISCOE' AS TEAM, lease, propnum FROM bc
  UNION ALL
  SELECT 'GALVAN' AS TEAM, lease, propnum FROM gc
)
SELECT c.TEAM, c.rule, count(*) AS entries,
  (SELECT count(DISTINCT s.propnum) FROM segl s
    WHERE s.TEAM = c.TEAM AND s.lease IN (SELECT lease FROM catalog c2 WHERE c2.TEAM = c.TEAM AND c2.rule = c.rule)) AS curves
FROM catalog c GROUP BY c.TEAM, c.rule"""

# ---------------------------------------------------------------- matching and placing

MATCH_WELLS_TO_CURVES_SQL = f"""WITH {WELL_CTES},
{CURVE_CTES}
SELECT w.lease, w.tc_name, (SELECT min(c.id) FROM catalog c WHERE c.tc_name = w.tc_name) AS id
FROM recoded w"""

WELLS_WITHOUT_CURVE_SQL = f"""WITH {WELL_CTES},
{CURVE_CTES}
SELECT tc_name, count(*) AS wells, count(DISTINCT scenario) AS scenarios FROM recoded w
WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE c.tc_name = w.tc_name)
GROUP BY tc_name"""

_KEY_PARTS = ["tc_region", "tc_sub", "zone", "h2s", "cc_dec", "eff_lat", "spacing"]
_PARTS_AS_TEXT = ", ".join(f"coalesce(CAST({c} AS VARCHAR), 'NA') AS p{i}" for i, c in enumerate(_KEY_PARTS, 1))
_PART_NAMES = ", ".join(f"m.p{i}" for i in range(1, 8))

CURVE_KEY_NEAR_MISSES_SQL = f"""WITH {WELL_CTES},
{CURVE_CTES},
wk AS (
  SELECT tc_name, {_PARTS_AS_TEXT}, count(*) AS wells FROM recoded w
  WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE c.tc_name = w.tc_name)
  GROUP BY ALL
),
ck AS (SELECT DISTINCT tc_name, {_PARTS_AS_TEXT} FROM catalog)
""" + "\nUNION ALL\n".join(
    f"""SELECT m.tc_name, m.wells, '{part}' AS part, count(*) AS catalog_keys, min(c.tc_name) AS example_key
FROM wk m JOIN ck c ON {' AND '.join(f'c.p{k} = m.p{k}' for k in range(1, 8) if k != i)}
GROUP BY m.tc_name, m.wells, {_PART_NAMES}"""
    for i, part in enumerate(_KEY_PARTS, 1)
)

SCENARIO_CURVE_COVERAGE_SQL = f"""WITH {WELL_CTES},
{CURVE_CTES},
m AS (
  SELECT scenario, EXISTS (SELECT 1 FROM catalog c WHERE c.tc_name = w.tc_name) AS hit FROM recoded w
)
SELECT scenario, count(*) AS wells, count(*) FILTER (WHERE hit) AS matched,
  CAST(count(*) FILTER (WHERE hit) AS DOUBLE) / count(*) AS share
FROM m GROUP BY scenario"""

CURVES_USED_BY_WELLS_SQL = f"""WITH {WELL_CTES},
{CURVE_CTES}
SELECT id, lease, tc_name, TEAM FROM catalog c WHERE tc_name IN (SELECT tc_name FROM recoded)"""

SLOT_CAPACITY_CHECK_SQL = f"""WITH {WELL_CTES}
SELECT w.wells, s.slots, s.slots >= w.wells AS enough, s.slots - w.wells AS spare
FROM (SELECT count(*) AS wells FROM costed) w,
     (SELECT count(*) AS slots FROM property_master WHERE corp_ryder = 'RM') s"""

ALLOCATE_SLOTS_SQL = f"""WITH {PLACED_CTES}
SELECT lease, n, PROPNUM, id, eff_lat_num AS eff_lat, spacing_num AS spacing FROM placed"""

PLACE_WELLS_IN_PROPERTIES_SQL = f"WITH {PLACED_CTES} SELECT {PLACED_SELECT} FROM placed"

WELLS_NULL_COUNTS_SQL = f"WITH {PLACED_CTES},\npw AS (SELECT {PLACED_SELECT} FROM placed)\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM pw"
    for c in [
        "scenario", "scenario_uid", "tc_name", "reservoir", "zone", "tc_region", "tc_sub", "h2s",
        "cc_dec", "eff_lat", "spacing", "well_count", "tc_lookup", "tc_zone", "team",
        "frac_design", "intan_cmpl", "district", "wtr_loe", "woe", "loe", "intan_drl", "lease",
        "id", "PROPNUM",
    ]
)

UPDATE_PROPERTIES_SQL = f"WITH {PLACED_CTES} SELECT * FROM updated"

SLOT_REUSE_REPORT_SQL = f"""WITH {PLACED_CTES}
SELECT w.scenario, count(*) AS wells,
  count(*) FILTER (WHERE p.corp10 = 'UPSIDE') AS reused,
  count(*) FILTER (WHERE p.corp10 = 'UPSIDE' AND p.lease IS DISTINCT FROM w.lease) AS overwritten
FROM placed w JOIN property_master p ON p.propnum = w.PROPNUM
GROUP BY w.scenario"""

_PLACED_DOUBLES = ("eff_lat_num", "spacing_num", "intan_cmpl", "wtr_loe", "woe", "loe", "intan_drl")


def _placed_text(expr: str) -> str:
    name = expr.split(" AS ")[-1].strip()
    source = expr.split(" AS ")[0].strip()
    if source in _PLACED_DOUBLES:
        return f"coalesce(regexp_replace(CAST({source} AS VARCHAR), '\\.0$', ''), 'NA') AS {name}"
    return f"coalesce(CAST({source} AS VARCHAR), 'NA') AS {name}"


EXPORT_WELLS_CSV_SQL = f"""WITH {PLACED_CTES}
SELECT n AS idx, {', '.join(_placed_text(c) for c in PLACED_SELECT.split(','))}
FROM placed"""

PLAN_WELLS_INTO_PROPERTIES_SQL = UPDATE_PROPERTIES_SQL

_PROPERTY_VALUE_COLUMNS = [c.strip() for c in PROPERTY_COLUMNS.split(",")][1:]

CHANGED_PROPERTY_ROWS_SQL = f"""WITH {PLACED_CTES},
d AS (
  SELECT p.propnum, ({' + '.join(f'CASE WHEN p.{c} IS DISTINCT FROM u.{c} THEN 1 ELSE 0 END' for c in _PROPERTY_VALUE_COLUMNS)})::BIGINT AS n_changed,
    u.lease AS new_lease
  FROM property_master p JOIN updated u USING (propnum)
)
SELECT * FROM d WHERE n_changed > 0"""

# ---------------------------------------------------------------- evaluation

_LOOKUP_CTE = f"lookup AS (SELECT * FROM ({BUILD_CURVE_LOOKUP_SQL}))"

WELL_EVALUATION_INPUTS_SQL = f"""WITH {PLACED_CTES},
{_LOOKUP_CTE}
SELECT w.lease, w.PROPNUM, w.scenario, w.tc_name, w.id, w.eff_lat_num AS eff_lat, w.spacing_num AS spacing,
  w.intan_cmpl, w.wtr_loe, w.woe, w.loe, w.intan_drl,
  (SELECT count(*) FROM lookup c WHERE CAST(c.id AS VARCHAR) = w.id) AS curves, {PARAMETER_LIST}
FROM placed w LEFT JOIN lookup l ON CAST(l.id AS VARCHAR) = w.id"""

CURVE_LOOKUP_UNUSED_SQL = f"""WITH {WELL_CTES},
{_LOOKUP_CTE}
SELECT * FROM lookup l WHERE NOT EXISTS (SELECT 1 FROM recoded w WHERE w.tc_name = l.tc_name)"""

AUDIT_PROPERTY_CURVE_LINKS_SQL = f"""WITH {PLACED_CTES},
{_LOOKUP_CTE},
curve_ids AS (
  SELECT u.propnum, u.corp12, u.corp14,
    (SELECT min(l.tc_name) FROM lookup l WHERE CAST(l.id AS VARCHAR) = u.corp12) AS lookup_name
  FROM updated u WHERE u.corp12 IS NOT NULL
)
SELECT *, CASE WHEN lookup_name IS NULL THEN 'no_curve' WHEN lookup_name = corp14 THEN 'linked' ELSE 'other_key' END AS status,
  propnum IN (SELECT PROPNUM FROM placed) AS placed
FROM curve_ids"""


def _feet(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, ' *[0-9]+([.][0-9]+)? *') THEN CAST(trim({c}) AS DOUBLE) END"


ASSIGN_NEAREST_CURVES_SQL = f"""WITH {WELL_CTES},
{_LOOKUP_CTE},
{CURVE_CTES},
pairs AS (
  SELECT w.lease, c.id, c.tc_name AS curve_name, abs({_feet('w.eff_lat')} - {_feet('c.eff_lat')}) AS lateral_gap,
    abs({_feet('w.spacing')} - {_feet('c.spacing')}) AS spacing_gap
  FROM recoded w JOIN catalog c ON c.tc_region = w.tc_region AND c.tc_sub = w.tc_sub AND c.zone = w.zone
    AND c.h2s = w.h2s AND c.cc_dec = w.cc_dec
  WHERE c.id IN (SELECT id FROM lookup)
),
best AS (
  SELECT * FROM pairs WHERE lateral_gap IS NOT NULL AND spacing_gap IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lease ORDER BY lateral_gap, spacing_gap, id) = 1
)
SELECT w.lease, w.tc_name, b.id AS curve_id, b.curve_name, b.lateral_gap, b.spacing_gap
FROM recoded w LEFT JOIN best b ON b.lease = w.lease"""

# ---------------------------------------------------------------- properties

FETCH_PROPERTY_TABLE_SQL = "SELECT * FROM property_master"

CLASSIFY_PROPERTY_ROWS_SQL = """SELECT propnum, corp_ryder,
  CASE WHEN corp_ryder = 'RM' THEN 'slot' WHEN corp_ryder = 'NON_RM' THEN 'kept' ELSE 'other' END AS class
FROM property_master"""

NUMBER_PROPERTIES_BY_KEY_SQL = "SELECT propnum, row_number() OVER (ORDER BY propnum) AS n FROM property_master"

PROPERTY_MONTH_ENDS_SQL = """SELECT propnum, last_day(CAST(prop_spud AS DATE)) AS spud_month_end,
  last_day(CAST(first_prod AS DATE)) AS first_prod_month_end
FROM property_master"""

PROPERTY_POINT_LOOKUP_SQL = """SELECT propnum, lease, intan_cmpl, intan_drl FROM property_master
WHERE propnum = (SELECT min(propnum) FROM property_master WHERE corp_ryder = 'RM')"""

FIRST_FREE_SLOTS_SQL = """SELECT row_number() OVER (ORDER BY propnum) AS pos, propnum
FROM property_master WHERE corp_ryder = 'RM' ORDER BY propnum LIMIT 1000"""

TIMESTAMPS_FIRST_PROPERTIES_SQL = """SELECT oil_dif_date, date_comp, first_prod, inc_end_date, prop_spud,
  prop_cmpl, prop_sales, prop_tbg, prop_al, last_update_date, propnum, corp_ryder, lease, corp9,
  corp10, corp11, corp12, corp13, corp14, corp15, team, zone, type_curve_region,
  type_curve_subregion, corpcall_dec, frac_design, district, eff_lat, well_spacing_plan_view,
  loe, woe, wtr_loe1, wtr_loe2, intan_cmpl, intan_drl
FROM property_master"""


def _as_text(c: str) -> str:
    if c in ("eff_lat", "well_spacing_plan_view", "loe", "woe", "wtr_loe1", "wtr_loe2", "intan_cmpl", "intan_drl"):
        return f"coalesce(regexp_replace(CAST({c} AS VARCHAR), '\\.0$', ''), 'NA') AS {c}"
    if c in ("oil_dif_date", "date_comp", "first_prod", "inc_end_date", "prop_spud", "prop_cmpl",
             "prop_sales", "prop_tbg", "prop_al", "last_update_date"):
        return f"coalesce(strftime({c}, '%Y-%m-%d %H:%M:%S'), 'NA') AS {c}"
    return f"coalesce({c}, 'NA') AS {c}"


EXPORT_PROPERTIES_CSV_SQL = (
    "SELECT row_number() OVER (ORDER BY propnum) AS idx, "
    + ", ".join(_as_text(c.strip()) for c in PROPERTY_COLUMNS.split(","))
    + " FROM property_master"
)

EXPORT_CURVE_TABLES_CSV_SQL = f"""WITH {CURVE_CTES}
SELECT id AS idx, CAST(id AS VARCHAR) AS id, coalesce(lease, 'NA') AS lease,
  coalesce(tc_name, 'NA') AS tc_name, coalesce(TEAM, 'NA') AS TEAM
FROM catalog"""


def all_queries() -> dict[str, str]:
    """Every reference statement, keyed by query name."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out
