"""Hourly consolidated bars maintained from a stream of landed intraday rows.

Rows may land late, in any order, twice, or restated.  Each micro-batch:

1. keeps the valid rows (on the bar grid, on a session, high not below low);
2. merges them into the bar table, one row per series and bar time with the
   latest landing winning (a max over a struct, so the order of batches does
   not matter);
3. recomputes the hourly bars of the (symbol, month) partitions it touched and
   replaces exactly those partitions of the output table.

Both tables are Parquet partitioned by symbol and month and replaced by
partition, so re-running a batch after a failure rewrites the same
partitions with the same content, and a restart from the stream checkpoint
neither loses nor doubles output.  A hot symbol spreads over its months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators.prepare import latest_version
from ticklake.session import path_exists, remove_own_folder
from ticklake.sources.intraday import BAR_KEY, VALUE_COLS, with_validity
from ticklake.sources.tables import FILES_PER_BATCH, expected_schema
from ticklake.sources.writers import folder_name, read_parts, write_partitions

PART = ["part", "month"]
BARS = ("symbol string, venue string, interval_min int, bar_time timestamp_ntz, open double, high double, low double, close double, "
        "volume bigint, landed_at timestamp, part string, month date")
HOURLY = ("symbol string, hour timestamp_ntz, open double, high double, low double, close double, volume bigint, n_venues int, "
          "part string, month date")
HOURLY_COLS = ["symbol", "hour", "open", "high", "low", "close", "volume", "n_venues"]


def hourly_bars(bars: DataFrame) -> DataFrame:
    """Per symbol and clock hour over all venues and intervals.

    open: of the earliest bar with an open (ties: smallest venue, then
    interval); close: of the latest bar with a close (same ties); high and
    low: extremes; volume: sum over hourly (60-minute) bars; n_venues:
    distinct venues.
    """
    b = bars.withColumn("hour", F.date_trunc("hour", "bar_time").cast("timestamp_ntz"))
    neg_time = F.lit(0) - F.unix_micros(F.col("bar_time").cast("timestamp"))
    first_open = F.min(F.when(F.col("open").isNotNull(),
                              F.struct(F.col("bar_time"), F.col("venue"), F.col("interval_min"), F.col("open"))))
    last_close = F.min(F.when(F.col("close").isNotNull(),
                              F.struct(neg_time.alias("t"), F.col("venue"), F.col("interval_min"), F.col("close"))))
    g = b.groupBy("symbol", "hour").agg(
        first_open.alias("_o"), last_close.alias("_c"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum(F.when(F.col("interval_min") == 60, F.col("volume"))).cast("bigint").alias("volume"),
        F.countDistinct("venue").cast("int").alias("n_venues"))
    return g.select("symbol", "hour", F.col("_o.open").alias("open"), "high", "low",
                    F.col("_c.close").alias("close"), "volume", "n_venues")


def merge_batch(batch: DataFrame, batch_id: int, cal: DataFrame, bars_path: str, out_path: str,
                staging_root: str) -> None:
    """Fold one micro-batch into the bar table and refresh the hourly partitions it touched."""
    spark = batch.sparkSession
    valid = (with_validity(batch, cal).where(F.col("invalid_reason").isNull())
             .select(*BAR_KEY, *VALUE_COLS, "landed_at", folder_name("symbol").alias("part"),
                     F.trunc(F.to_date("bar_time"), "month").alias("month")))
    touched = valid.select(*PART).distinct()
    incoming = valid
    if path_exists(spark, bars_path):
        old = read_parts(spark, bars_path, BARS).join(touched, PART, "left_semi")
        incoming = valid.unionByName(old.select(*valid.columns))
    merged = latest_version(incoming, BAR_KEY, "landed_at", VALUE_COLS + PART)
    # The bar partitions are read above; stage the merge before replacing them.
    staging = f"{staging_root}/batch-{batch_id}"
    merged.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    write_partitions(staged, bars_path, PART)
    hourly = hourly_bars(staged).withColumns({"part": folder_name("symbol"), "month": F.trunc(F.to_date("hour"), "month")})
    write_partitions(hourly, out_path, PART)
    remove_own_folder(spark, staging)


def run_hourly_stream(spark: SparkSession, source_dir: str, file_glob: str, cal: DataFrame, out_path: str, state_path: str,
                      checkpoint_path: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Process every landed file available now, then return the hourly table."""
    stream = (spark.readStream.schema(expected_schema("intraday_quotes")).option("maxFilesPerTrigger", files_per_trigger)
              .option("pathGlobFilter", file_glob).parquet(source_dir))
    bars_path = f"{state_path}/bars"
    staging_root = f"{state_path}/staging"

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, cal, bars_path, out_path, staging_root)

    query = (stream.writeStream.outputMode("update").foreachBatch(each)
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_parts(spark, out_path, HOURLY).select(*HOURLY_COLS)
