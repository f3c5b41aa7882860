"""A later planning round from raw CSV records, against Python's CSV reader and the reference SQL
run on what that reader gives."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter

import duckdb
import pandas as pd
import pytest

from tests.oracle import duck, spark_rows
from wellplan import queries
from wellplan.plans import curves, revisions
from wellplan.plans.reference_sql import (
    BUILD_CURVE_LOOKUP_SQL,
    CURVE_CTES,
    PLACED_CTES,
    PREPARE_WELLS_SQL,
    SEGMENT_COLUMNS,
    UPDATE_PROPERTIES_SQL,
    WELL_CTES,
)
from wellplan.plans.rules import PROPERTY_RULES
from wellplan.sources.records import profile_records, read_export_records
from wellplan.sources.tables import SEGMENT_SCHEMA

NUMBERS = {"q_start", "q_end", "duration", "b_factor", "decline", "stick_map", "section"}


def _files(tables_dir):
    """Headers and records of every file, as Python's CSV reader sees them."""
    sql = f"SELECT export, file, line_id, record FROM '{tables_dir}/export_records.parquet' ORDER BY line_id"
    files = {}
    for export, file, line, record in duckdb.sql(sql).fetchall():
        cells = next(csv.reader(io.StringIO(record, newline="")))
        files.setdefault((export, file), []).append((line, cells))
    return files


def _later(tables_dir):
    """The reference database over the later round's wells and curves."""
    con = duck(tables_dir)
    parts = {"wells": [], "briscoe": [], "galvan": []}
    for (export, _), ((_, header), *records) in _files(tables_dir).items():
        names = [re.sub("[^a-z0-9]", "_", h.lower()).strip("_") for h in header]
        for line, cells in records:
            row = {n: None if c == "NA" or (n in NUMBERS and not c) else c for n, c in zip(names, cells)}
            parts[export].append({"row_num": line, **row})
    for export, table in (("wells", "well_inventory"), ("briscoe", "curve_segments_briscoe"), ("galvan", "curve_segments_galvan")):
        frame = pd.DataFrame(parts[export]).astype(object)
        con.register("frame", frame.where(frame.notna(), None))
        columns = SEGMENT_COLUMNS if export != "wells" else [c for c in frame.columns]
        kinds = {"row_num": "BIGINT", "stick_map": "BIGINT", "edited_at": "TIMESTAMP"} | {c: "DOUBLE" for c in NUMBERS - {"stick_map"}}
        typed = ", ".join(f"CAST({c} AS {kinds.get(c, 'VARCHAR')}) AS {c}" for c in columns)
        con.execute(f"DROP VIEW {table}")
        con.execute(f"CREATE TABLE {table} AS SELECT {typed} FROM frame")
        con.unregister("frame")
    return con


@pytest.fixture(scope="module")
def now(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def later(sf001):
    return _later(sf001)


def _records(spark, *files):
    rows = [(export, file, i, r) for export, file, records in files for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "export string, file string, line_id long, record string").repartition(4)


def test_cells_are_read_by_their_files_own_header(spark):
    # Made-up records with every kind of quoting.
    records = _records(
        spark,
        ("x", "a.csv", ["Name,Size (ft),Note", ',7,"a, b"', '"say ""hi""", 8.5 ,"two\r\nlines\n"', 'NA,NA,"NA"', '"",long,']),
        ("x", "b.csv", ['"Note","Name",Size (ft)', "n,m,-1"]),
        ("x", "c.csv", ["Name,Size (ft),Note"]),
    )
    from pyspark.sql.types import StructType

    schema = StructType().add("row_num", "long").add("name", "string").add("size", "double").add("note", "string")
    rows = sorted(map(tuple, read_export_records(records, schema, headers={"size": "size__ft_"}).collect()), key=repr)
    assert rows == sorted(
        [
            (1, "", 7.0, "a, b"),
            (2, 'say "hi"', 8.5, "two\r\nlines\n"),
            (3, None, None, "NA"),
            (4, "", None, ""),
            (1, "m", -1.0, "n"),
        ],
        key=repr,
    )
    with pytest.raises(Exception, match="no column weight in"):
        read_export_records(records, schema.add("weight", "string"), headers={"size": "size__ft_"}).collect()
    profiles = {(r["file"], r.pos): tuple(r)[2:] for r in profile_records(records).collect()}
    assert len(profiles) == 9
    assert profiles["a.csv", 2] == ("Size (ft)", "size__ft_", 4, 1, 0, False)
    assert profiles["b.csv", 3] == ("Size (ft)", "size__ft_", 1, 0, 0, True)
    assert profiles["c.csv", 1] == ("Name", "name", 0, 0, 0, False)


def test_a_very_long_cell_is_read_whole(spark):
    # A made-up note of two million characters, full of quotes and commas.
    note = 'x,"y"\n' * 350_000
    quoted = note.replace('"', '""')
    records = _records(spark, ("x", "a.csv", ["Name,Note", f'n,"{quoted}"']))
    row = read_export_records(records, SEGMENT_SCHEMA.__class__().add("note", "string")).first()
    assert row.note == note


def test_profile_of_the_stored_records(spark, sf001):
    expected = {}
    for (_, file), ((_, header), *records) in _files(sf001).items():
        for at, raw in enumerate(header):
            cells = [cells[at] for _, cells in records]
            other = [c for c in cells if c not in ("NA", "")]
            number = bool(other) and all(re.fullmatch(r" *-?[0-9]+(\.[0-9]+)? *", c) for c in other)
            name = re.sub("[^A-Za-z0-9_]", "_", raw).lower()
            expected[file, at + 1] = (raw, name, len(cells), cells.count("NA"), cells.count(""), number)
    found = {(r["file"], r.pos): tuple(r)[2:] for r in queries.profile_export_files(spark, sf001).collect()}
    assert found == expected


def test_changes_against_the_current_plan(spark, sf001, now, later):
    key = f"SELECT scenario, scenario_uid, tc_name FROM ({PREPARE_WELLS_SQL})"
    old, new = (Counter(con.execute(key).fetchall()) for con in (now, later))
    revised = {scenario for scenario, _, _ in new}
    expected = [(*k, "added", n) for k, n in new.items() if k not in old]
    expected += [(*k, "dropped", n) for k, n in old.items() if k not in new and k[0] in revised]
    found = queries.planned_well_changes(spark, sf001)
    assert expected and Counter(map(tuple, found.collect())) == Counter(expected)
    plan = spark.createDataFrame([("s", "u", "k"), ("s", "u", "k")], "scenario string, scenario_uid string, tc_name string")
    assert revisions.plan_changes(plan, plan).count() == 0


def _refreshed(now, later):
    """The refreshed catalog, (label, rule) to (id, key), and the new ids of later entries."""
    entries = f"WITH {CURVE_CTES} SELECT lease, rule, id, tc_name FROM catalog ORDER BY id"
    catalog = {(lease, rule): (i, name) for lease, rule, i, name in now.execute(entries).fetchall()}
    highest, ids = max(i for i, _ in catalog.values()), {}
    for lease, rule, i, name in later.execute(entries).fetchall():
        if (lease, rule) not in catalog:
            highest += 1
            catalog[lease, rule] = (highest, name)
        ids[i] = catalog[lease, rule][0]
    return catalog, ids


def test_known_curves_keep_their_ids(spark, sf001, now, later):
    _, ids = _refreshed(now, later)
    new = [(name, ids[i], *rest) for name, i, *rest in later.execute(BUILD_CURVE_LOOKUP_SQL).fetchall()]
    replaced = {row[1] for row in new}
    kept = [row for row in now.execute(BUILD_CURVE_LOOKUP_SQL).fetchall() if row[1] not in replaced]
    found = queries.refresh_curve_tables(spark, sf001)
    assert found.columns == curves.LOOKUP_COLUMNS
    expected = Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in [*kept, *new])
    assert new and Counter(spark_rows(found)) == expected


def test_refreshing_again_changes_nothing(spark):
    columns = "id long, lease string, tc_region string, tc_sub string, eff_lat string, zone string, spacing string, h2s string, cc_dec string, TEAM string, tc_name string, rule string, first_row long"
    row = lambda i, lease, rule: (i, lease, *["x"] * 9, rule, i)
    stored = spark.createDataFrame([row(1, "a", "b1"), row(2, "a", "b3"), row(3, "b", "b8")], columns)
    later = spark.createDataFrame([row(1, "c", "b1"), row(2, "a", "b3"), row(3, "c", "g1")], columns)
    once, ids = revisions.refresh_catalog(stored, later)
    assert {(r.lease, r.rule): r.id for r in ids.collect()} == {("c", "b1"): 4, ("a", "b3"): 2, ("c", "g1"): 5}
    twice, _ = revisions.refresh_catalog(once, later)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect())) and once.count() == 5


def test_two_rounds_into_one_table(spark, sf001, now, later):
    first = now.execute(UPDATE_PROPERTIES_SQL).df()
    later.execute("CREATE OR REPLACE TEMP VIEW property_master AS SELECT * FROM first")
    try:
        expected = later.execute(UPDATE_PROPERTIES_SQL).fetchall()
    finally:
        later.execute("DROP VIEW temp.property_master")
    found = queries.replan_stored_properties(spark, sf001)
    texts = found.columns[:17]
    assert first.shape[0] == len(expected)
    assert Counter(tuple(r) for r in found.select(texts).collect()) == Counter(row[:17] for row in expected)


def test_revised_scenarios_leave_the_others_alone(spark, sf001, now, later):
    catalog, _ = _refreshed(now, later)
    lowest = {}
    for i, name in sorted(catalog.values()):
        lowest.setdefault(name, i)
    before = {r[0]: r for r in now.execute(UPDATE_PROPERTIES_SQL).fetchall()}
    held = dict(now.execute(f"WITH {PLACED_CTES} SELECT PROPNUM, scenario FROM placed").fetchall())
    new = later.execute(f"WITH {WELL_CTES} SELECT lease, scenario_uid, h2s, scenario, tc_name FROM recoded ORDER BY n").fetchall()
    revised = {row[3] for row in new}
    free = sorted((key not in held, key) for key, r in before.items() if r[1] == "RM" and held.get(key) in (None, *revised))
    filled = {key: well for (_, key), well in zip(free, new)}
    emptied = {key for unused, key in free if not unused} - set(filled)
    found = queries.revise_planned_scenarios(spark, sf001)
    fields = {c for c, _ in PROPERTY_RULES.mapping} | {"corp10"}
    rows = {r.propnum: r for r in found.collect()}
    assert rows.keys() == before.keys() and len(filled) == len(new)
    for key, row in rows.items():
        if key in filled:
            lease, uid, h2s, scenario, name = filled[key]
            curve = str(lowest[name]) if name in lowest else None
            assert (row.lease, row.corp9, row.corp10, row.corp11, row.corp12) == (lease, uid, "UPSIDE", h2s, curve)
            assert (row.corp13, row.corp14, row.corp_ryder) == (scenario, name, "RM")
        elif key in emptied:
            assert row.corp_ryder == "RM" and all(row[c] is None for c in fields)
        else:
            assert tuple(row)[:17] == before[key][:17]
