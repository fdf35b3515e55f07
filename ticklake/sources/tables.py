"""Reading landed tables with declared schemas.

Each landed table has an expected schema.  ``read_table`` checks that the
expected columns are present with the expected types and fails the run
otherwise, then selects only those columns so later projections prune the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CONTRACT = "contract_name string, strike double, last_price double, bid double, ask double, " \
            "volume bigint, open_interest bigint, implied_vol double"

LANDED_SCHEMAS: dict[str, str] = {
    "intraday_quotes": "symbol string, venue string, interval_min int, bar_time timestamp_ntz, "
                       "open double, high double, low double, close double, volume bigint, "
                       "slice_name string, landed_at timestamp",
    "daily_quotes": "symbol string, trade_date date, open double, high double, low double, close double, "
                    "adj_close double, volume bigint, landed_at timestamp",
    "futures_daily": "root string, underlying string, trade_date date, f_open double, f_high double, "
                     "f_low double, f_close double, f_volume bigint",
    "rate_observations": "series_code string, obs_date date, value double, published_at timestamp",
    "yield_curves": "curve_id string, curve_date date, m1 double, m2 double, m3 double, m6 double, "
                    "y1 double, y2 double, y3 double, y5 double, y7 double, y10 double, y20 double, y30 double",
    "option_chains": "underlying string, quote_date date, landed_at timestamp, "
                     f"data array<struct<expiration_date: string, options: struct<call: array<struct<{_CONTRACT.replace(' string', ': string').replace(' double', ': double').replace(' bigint', ': bigint')}>>, "
                     f"put: array<struct<{_CONTRACT.replace(' string', ': string').replace(' double', ': double').replace(' bigint', ': bigint')}>>>>>",
    "score_ledgers": "ledger_name string, line_no int, model string, arima_order string, diffs string, "
                     "mod_order string, trend string, intercept string, date_feat string, fourier string, "
                     "fourier_m string, fourier_k string, boxcox string, log_transform string, scored string, "
                     "aic string, rmse string, rmse_pc string, smape string, cv_time string",
    "exchange_closures": "market string, closure_date date, kind string, note string, close_time int",
}


#: Landed files that a stream folds into its tables at once, so that a backlog comes in steps.
FILES_PER_BATCH = 500


class SchemaMismatch(ValueError):
    """A landed table lacks an expected column or has it with another type."""


def expected_schema(name: str) -> StructType:
    return StructType.fromDDL(LANDED_SCHEMAS[name])


def check_schema(df: DataFrame, expected: StructType, name: str = "table") -> DataFrame:
    """Fail when an expected column is missing or typed differently; keep only expected columns."""
    have = {f.name.lower(): f.dataType for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        got = have.get(f.name.lower())
        if got is None:
            problems.append(f"missing column {f.name}")
        elif got.simpleString() != f.dataType.simpleString():
            problems.append(f"{f.name} is {got.simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; landed tables are schema-checked."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if check and name in LANDED_SCHEMAS:
        df = check_schema(df, expected_schema(name), name)
    return df
