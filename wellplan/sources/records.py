"""Raw CSV exports kept as a table with one row per record.

Files are loaded as they are, so the table has a row per CSV record (a quoted cell may hold
line breaks) and nothing is typed yet.  Records are split into cells by one expression, in
parallel over all rows: no task needs a whole file.  Each file is read by its own header, the
record at its lowest position, so columns may stand in any order.

The table has the columns ``export``, ``file``, ``line_id`` (position, rising within a file) and
``record``, none of them null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from wellplan.functions.text import header_name
from wellplan.runtime import materialize

# A comma and the cell after it: quoted, with quotes inside doubled, or plain.
CELL_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
MISSING = "NA"
NUMBER_PATTERN = r"^ *-?[0-9]+([.][0-9]+)? *$"


def record_cells(record: Column, missing: str | None = MISSING) -> Column:
    """Array of a record's cells without their quotes; an unquoted ``missing`` becomes null."""
    written = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL_PATTERN), F.lit(1))

    def cell(raw: Column) -> Column:
        inside = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
        plain = raw if missing is None else F.when(raw != missing, raw)
        return F.when(raw.startswith('"'), inside).otherwise(plain)

    return F.transform(written, cell)


def file_headers(records: DataFrame) -> DataFrame:
    """One row per file: ``file``, the ``header_line``, its cells ``headers`` and their ``names``."""
    first = records.groupBy("file").agg(
        F.min("line_id").alias("header_line"), F.min_by("record", "line_id").alias("header")
    )
    headers = record_cells(F.col("header"), missing=None)
    return first.select("file", "header_line", headers.alias("headers")).withColumn(
        "names", F.transform("headers", header_name)
    )


def _with_headers(records: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Records below their file's header, with that header's columns and their ``cells``.

    ``places`` tells where the cell of each of ``columns`` is; a file without one of them stops
    the read.  The headers are written first: Spark then knows how small they are and need not
    shuffle the records to join them, and columns are looked up once per file, not per record.
    """
    wanted = F.array(*map(F.lit, columns)).cast("array<string>")
    found = {
        "places": F.transform(wanted, lambda c: F.array_position("names", c).cast("int") - 1),
        "lacking": F.get(F.array_except(wanted, "names"), F.lit(0)),
    }
    headers = materialize(file_headers(records).withColumns(found), "headers")
    below = records.join(headers, "file").where(F.col("line_id") > F.col("header_line"))
    message = F.concat(F.lit("no column "), F.col("lacking"), F.lit(" in "), F.col("file"))
    cells = F.when(F.col("lacking").isNull(), record_cells(F.col("record"))).otherwise(F.raise_error(message))
    return below.withColumn("cells", cells)


def read_export_records(
    records: DataFrame,
    schema: StructType,
    position: str = "row_num",
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """The records of an export as a table of ``schema``.

    A column is found by its header's name (see ``header_name``), or by the one ``headers`` gives
    for it; ``position`` takes the record's position.  An unquoted ``NA`` is null in any
    column.  An empty cell is null in a column that is not text, and so is one that does not
    convert.  A file without one of the columns stops the read.
    """
    named = {f.name: (headers or {}).get(f.name, f.name) for f in schema.fields if f.name != position}
    rows = _with_headers(records, list(named.values()))
    at = {name: i for i, name in enumerate(named)}
    cells = []
    for field in schema.fields:
        if field.name == position:
            cells.append(F.col("line_id").cast(field.dataType).alias(position))
            continue
        cell = F.get("cells", F.get("places", F.lit(at[field.name])))
        if not isinstance(field.dataType, StringType):
            cell = F.when(F.trim(cell) != "", cell).try_cast(field.dataType)
        cells.append(cell.alias(field.name))
    return rows.select(*cells)


def profile_records(records: DataFrame) -> DataFrame:
    """One row per file and column, to look at before loading: ``file``, ``pos``, ``header``, ``name``,
    ``records`` below the header, ``missing`` and ``blank`` cells, and ``is_number``, whether the
    column has other cells and all of them are plain numbers."""
    headers = file_headers(records)
    columns = headers.select("file", "names", F.posexplode("headers").alias("at", "header")).select(
        "file", "at", "header", F.get("names", F.col("at")).alias("name")
    )
    cell = F.col("cell")
    filled = cell.isNotNull() & (cell != "")
    counts = (
        _with_headers(records)
        .select(F.col("file").alias("of_file"), F.posexplode("cells").alias("of_at", "cell"))
        .groupBy("of_file", "of_at")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(cell.isNull()).alias("missing"),
            F.count_if(cell == "").alias("blank"),
            F.count_if(filled).alias("filled"),
            F.count_if(filled & cell.rlike(NUMBER_PATTERN)).alias("numbers"),
        )
    )
    same = (F.col("file") == F.col("of_file")) & (F.col("at") == F.col("of_at"))
    number = (F.col("filled") > 0) & (F.col("filled") == F.col("numbers"))
    return columns.join(counts, same, "left").select(
        "file",
        (F.col("at") + 1).alias("pos"),
        "header",
        "name",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("records", "missing", "blank")),
        F.coalesce(number, F.lit(False)).alias("is_number"),
    )
