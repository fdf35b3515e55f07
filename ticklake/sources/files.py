"""Reading landed CSV deliveries with declared schemas.

Vendor files carry positional columns; the schema is declared, never
inferred, and column names are standardised on read (futures columns take an
``f_`` prefix).  Intraday times are read as zone-less timestamps.  Several
monthly slice files can be read at once; each row keeps the name of the file
it came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DAILY_CSV_SCHEMA = ("date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, adj_close DOUBLE, "
                    "volume BIGINT")
INTRADAY_CSV_SCHEMA = "time TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT"
VALUE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]


def read_daily_bars_csv(spark: SparkSession, paths: str | list[str], futures: bool = False) -> DataFrame:
    """Daily OHLCV files with a header line; ``futures`` prefixes the value columns with ``f_``."""
    df = (spark.read.schema(DAILY_CSV_SCHEMA).option("header", True).option("dateFormat", "yyyy-MM-dd")
          .csv(paths))
    if futures:
        df = df.withColumnsRenamed({c: f"f_{c}" for c in VALUE_COLUMNS})
    return df.withColumnRenamed("date", "trade_date")


def read_intraday_bars_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Intraday bar files in any row order, with the source file name of each row."""
    df = (spark.read.schema(INTRADAY_CSV_SCHEMA).option("header", True)
          .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(paths))
    return df.select(F.col("time").alias("bar_time"), "open", "high", "low", "close", "volume",
                     F.col("_metadata.file_name").alias("source_file"))
