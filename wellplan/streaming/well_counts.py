"""Per-scenario well counts kept current while inventory files arrive.

The stream cleans each arriving inventory row exactly like the batch job and adds the
number of sour-gas branches it produces to its scenario's running total.  Totals live
in the streaming state store under ``checkpoint``, so a restarted query continues from
the last committed micro-batch and never counts a row twice.  Each micro-batch appends the new
totals of the scenarios it changed to ``sink``; readers take the newest total of each.
There is no watermark: a late ``edited_at`` does not change which scenario a row counts
toward, and the state holds one row per scenario.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellplan.plans.wells import branch_count, clean_inventory
from wellplan.runtime import is_file, path_exists
from wellplan.sources.tables import INVENTORY_SCHEMA


def scenario_well_counts_stream(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: wells per cleaned scenario."""
    rows = clean_inventory(stream)
    return rows.groupBy("scenario").agg(F.sum(branch_count(rows)).cast("long").alias("wells"))


def latest_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The newest total of every scenario (none before the first micro-batch).

    A micro-batch that was written twice, after a restart, gave the same totals both times.
    """
    if not path_exists(spark, sink):
        return spark.createDataFrame([], "scenario string, wells long")
    return spark.read.parquet(sink).groupBy("scenario").agg(F.max_by("wells", "epoch").alias("wells"))


def run_scenario_well_counts(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    sink: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every inventory file at ``source_dir``, a folder or one file, and return
    the totals.

    Runs with an available-now trigger (all pending files, then stop); call it again
    after new files land to continue from the checkpoint.
    """
    reader = spark.readStream.schema(INVENTORY_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_file(spark, source_dir):
        # A stream watches folders; one file is watched as the only one of its folder.
        source_dir, _, name = source_dir.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    counts = scenario_well_counts_stream(reader.parquet(source_dir))

    def write_totals(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(sink)

    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_totals)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_counts(spark, sink)
