"""Small operators on rows the tests build: session joins, grids, unions, files and model storage."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from ticklake.operators import forecast as fc
from ticklake.operators import prepare as prep
from ticklake.operators.calendar import is_trading_day, trading_calendar
from ticklake.sources.files import read_daily_bars_csv, read_intraday_bars_csv
from ticklake.sources.tables import expected_schema

D = dt.date


@pytest.fixture(scope="module")
def cal(spark):
    closures = spark.createDataFrame([("EQ", D(2021, 3, 3), "closed", "made-up closure for the test", None)],
                                     expected_schema("exchange_closures"))
    return trading_calendar(spark, closures, "EQ", "2021-01-01", "2021-12-31")


def test_is_trading_day_flags_and_filters(spark, cal):
    df = spark.createDataFrame([(D(2021, 3, 2),), (D(2021, 3, 3),), (D(2021, 3, 6),)], "d date")
    flags = {r.d: r.is_trading_day for r in is_trading_day(df, "d", cal).collect()}
    assert flags == {D(2021, 3, 2): True, D(2021, 3, 3): False, D(2021, 3, 6): False}
    assert [r.d for r in is_trading_day(df, "d", cal, keep_only=True).collect()] == [D(2021, 3, 2)]


def test_join_lagged_uses_sessions_not_rows(spark, cal):
    left = spark.createDataFrame([("A", D(2021, 3, 4), 1.0), ("A", D(2021, 3, 8), 2.0)], "k string, d date, p double")
    # Futures rows on Tue 2 Mar and Fri 5 Mar; Wed 3 Mar is closed.
    right = spark.createDataFrame([("A", D(2021, 3, 2), 10.0), ("A", D(2021, 3, 5), 20.0)],
                                  "k string, d date, f double")
    got = {r.d: r.f for r in prep.join_lagged(left, right, ["k"], "d", cal).collect()}
    # Thursday pairs with Tuesday (the session before it); Monday 8 Mar pairs with Friday.
    assert got == {D(2021, 3, 4): 10.0, D(2021, 3, 8): 20.0}


def test_csv_readers(spark, tmp_path):
    daily = tmp_path / "daily.csv"
    daily.write_text("Date,Open,High,Low,Close,Adj Close,Volume\n2021-03-02,1,2,0.5,1.5,1.4,100\n")
    f = read_daily_bars_csv(spark, str(daily), futures=True).collect()[0]
    assert (f.trade_date, f.f_close, f.f_volume) == (D(2021, 3, 2), 1.5, 100)
    intraday = tmp_path / "slices"
    intraday.mkdir()
    (intraday / "y1m01.csv").write_text("time,open,high,low,close,volume\n2020-01-02 10:00:00,1,2,0.5,1.5,7\n")
    (intraday / "y1m02.csv").write_text("time,open,high,low,close,volume\n2020-02-03 09:00:00,1,2,0.5,1.5,8\n")
    rows = read_intraday_bars_csv(spark, str(intraday)).orderBy("bar_time").collect()
    assert [r.source_file for r in rows] == ["y1m01.csv", "y1m02.csv"]
    assert rows[0].bar_time == dt.datetime(2020, 1, 2, 10, 0)


def test_model_storage_round_trip(spark, tmp_path):
    models = spark.createDataFrame([("a", "k1", 1.0), ("b", "k1", 2.0)], "series_id string, spec_key string, aic double")
    path = str(tmp_path / "models")
    fc.save_models(models, path, "grid")
    fc.save_models(models.where(F.col("series_id") == "a"), path, "auto")
    assert fc.load_models(spark, path, "grid").count() == 2
    assert [r.series_id for r in fc.load_models(spark, path, "auto").collect()] == ["a"]
    # Saving an origin again replaces only that origin.
    fc.save_models(models.where(F.col("series_id") == "b"), path, "auto")
    assert [r.series_id for r in fc.load_models(spark, path, "auto").collect()] == ["b"]
    assert fc.load_models(spark, path, "grid").count() == 2
