"""Replacing a stored Parquet table without ever losing it.

Every new version of a table gets a folder of its own.  A version is current once its
``_CURRENT`` marker exists, and writing that one empty file is the only step that changes
what readers see.  Until then, and after any failure, they read the version before, which
is never touched.  A table that was never replaced is read from its own path.

Layout next to a table at ``T``::

    T.versions/<number>/data/      complete version (Spark's _SUCCESS marks it whole)
    T.versions/<number>/_CURRENT   written once the data is complete

Versions are numbered upwards, so a replaced version and every unfinished copy older than
the current one are out of date for good.  The version before the current one stays for
readers that are still at it.  Older ones are retired: a replace removes those that the same
run wrote, and :func:`retired_versions` lists what earlier runs left for whoever cleans up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wellplan.runtime import path_exists, remove_own_path

StepHook = Callable[[str], None]

# Version folders written by this process.
_written: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, target: str) -> list[str]:
    """Folders of all versions, oldest first."""
    root = f"{target.rstrip('/')}.versions"
    if not path_exists(spark, root):
        return []
    fs, folder = _fs(spark, root)
    return [f"{root}/{name}" for name in sorted(str(s.getPath().getName()) for s in fs.listStatus(folder))]


def current_path(spark: SparkSession, target: str) -> str | None:
    """Folder of the rows readers of ``target`` get, or None when there is no table yet."""
    for version in reversed(_versions(spark, target)):
        if path_exists(spark, f"{version}/_CURRENT"):
            return f"{version}/data"
    return target if path_exists(spark, target) else None


def read_stored(spark: SparkSession, target: str) -> DataFrame:
    """The current version of the table at ``target``."""
    return spark.read.parquet(current_path(spark, target) or target)


def pending_stages(spark: SparkSession, target: str) -> list[str]:
    """Complete versions newer than the current one that were not switched to, oldest first."""
    pending: list[str] = []
    for version in _versions(spark, target):
        if path_exists(spark, f"{version}/_CURRENT"):
            pending = []
        elif path_exists(spark, f"{version}/data/_SUCCESS"):
            pending.append(version)
    return pending


def retired_versions(spark: SparkSession, target: str) -> list[str]:
    """Folders older than the version before the current one, oldest first."""
    versions = _versions(spark, target)
    switched = [i for i, version in enumerate(versions) if path_exists(spark, f"{version}/_CURRENT")]
    return versions[: switched[-2]] if len(switched) > 1 else []


def _switch_to(spark: SparkSession, version: str, hook: StepHook | None) -> None:
    if hook:
        hook("replacing")
    fs, marker = _fs(spark, f"{version}/_CURRENT")
    fs.create(marker, True).close()
    if hook:
        hook("replaced")


def recover_table(spark: SparkSession, target: str, hook: StepHook | None = None) -> bool:
    """Switch to the newest complete version a stopped replace left; True if there is one."""
    pending = pending_stages(spark, target)
    if pending:
        _switch_to(spark, pending[-1], hook)
    return bool(pending)


def replace_table(df: DataFrame, target: str, hook: StepHook | None = None) -> DataFrame:
    """Make ``df`` the current version of the table at ``target`` and return it as stored.

    ``df`` may be computed from the table itself.  ``hook`` is called with the step names
    ``staged``, ``replacing`` and ``replaced`` (for monitoring and failure drills).
    """
    spark = df.sparkSession
    versions = _versions(spark, target)
    number = int(versions[-1].rpartition("/")[2]) + 1 if versions else 1
    version = f"{target.rstrip('/')}.versions/{number:010d}"
    _written.add(version)
    df.write.mode("errorifexists").parquet(f"{version}/data")
    if hook:
        hook("staged")
    _switch_to(spark, version, hook)
    for old in _written.intersection(retired_versions(spark, target)):
        remove_own_path(spark, old)
        _written.discard(old)
    return read_stored(spark, target)
