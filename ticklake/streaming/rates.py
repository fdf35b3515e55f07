"""Current rate values maintained from a stream of rate publications.

Each micro-batch adds its distinct rows to a versions table (one row per
distinct publication, one folder for each series) and then recomputes, for the
series it touched, one current row per (series, date): the value and
publication time of the latest publication, the number of distinct
publications, and whether their values differ.  Current rows replace the
series' partition of the output table, so a batch re-run after a restart
writes the same rows again and nothing is doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.session import path_exists, remove_own_folder
from ticklake.sources.tables import FILES_PER_BATCH, expected_schema
from ticklake.sources.writers import folder_name, read_parts, write_partitions

VERSIONS = "series_code string, obs_date date, value double, published_at timestamp, part string"
CURRENT = "series_code string, obs_date date, value double, published_at timestamp, versions int, revised boolean, part string"
KEY = ["series_code", "obs_date"]
ROW = ["series_code", "obs_date", "value", "published_at"]
CURRENT_COLS = ["series_code", "obs_date", "value", "published_at", "versions", "revised"]


def current_rates(versions: DataFrame) -> DataFrame:
    """Latest publication per key, with the count of distinct publications and a revision flag."""
    g = versions.groupBy(*KEY).agg(
        F.max(F.struct("published_at", "value")).alias("_l"),
        F.count(F.lit(1)).cast("int").alias("versions"),
        (F.size(F.collect_set(F.struct("value"))) > 1).alias("revised"))
    return g.select(*KEY, F.col("_l.value").alias("value"), F.col("_l.published_at").alias("published_at"),
                    "versions", "revised")


def merge_batch(batch: DataFrame, batch_id: int, versions_path: str, out_path: str, staging_root: str) -> None:
    spark = batch.sparkSession
    rows = batch.select(*ROW).distinct().withColumn("part", folder_name("series_code"))
    touched = rows.select("part").distinct()
    incoming = rows
    if path_exists(spark, versions_path):
        incoming = rows.unionByName(read_parts(spark, versions_path, VERSIONS).join(touched, "part", "left_semi"))
    staging = f"{staging_root}/batch-{batch_id}"
    incoming.distinct().write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    write_partitions(staged, versions_path, ["part"])
    write_partitions(current_rates(staged).withColumn("part", folder_name("series_code")), out_path, ["part"])
    remove_own_folder(spark, staging)


def run_rates_stream(spark: SparkSession, source_dir: str, file_glob: str, out_path: str, state_path: str, checkpoint_path: str,
                     files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Consume every publication file available now, then return the current-rates table."""
    stream = (spark.readStream.schema(expected_schema("rate_observations")).option("maxFilesPerTrigger", files_per_trigger)
              .option("pathGlobFilter", file_glob).parquet(source_dir))
    versions_path = f"{state_path}/versions"
    staging_root = f"{state_path}/staging"

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, versions_path, out_path, staging_root)

    query = (stream.writeStream.outputMode("update").foreachBatch(each)
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_parts(spark, out_path, CURRENT).select(*CURRENT_COLS)
