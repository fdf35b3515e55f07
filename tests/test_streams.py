"""Streaming jobs against brute-force answers, including late files and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ticklake.operators.calendar import trading_calendar
from ticklake.plans.streams import stream_latest_rates
from ticklake.sources.tables import expected_schema
from ticklake.streaming.intraday import run_hourly_stream
from ticklake.streaming.rates import run_rates_stream

T0 = dt.datetime(2021, 3, 1, 12, 0, 0)


def _write(spark, rows, name, folder, file_name):
    path = os.path.join(folder, f"{file_name}.tmp")
    spark.createDataFrame(rows, expected_schema(name)).coalesce(1).write.parquet(path)
    part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
    os.rename(os.path.join(path, part), os.path.join(folder, f"{file_name}.parquet"))


def test_latest_rates_stream_with_revisions_and_restart(spark, tmp_path):
    src = tmp_path / "landing"
    src.mkdir()
    d1, d2 = dt.date(2021, 3, 1), dt.date(2021, 3, 2)
    first = [("OVN_X", d1, 1.0, T0), ("OVN_X", d1, 1.0, T0),  # an exact repeat counts once
             ("OVN_X", d2, None, T0)]                           # unpublished value
    _write(spark, first, "rate_observations", str(src), "rate_observations_1")
    out, state, ck = str(tmp_path / "current"), str(tmp_path / "state"), str(tmp_path / "ck")
    got = {(r.obs_date, ): r for r in run_rates_stream(spark, str(src), "rate_observations_*.parquet",
                                                       out, state, ck).collect()}
    assert got[(d1,)].versions == 1 and not got[(d1,)].revised
    assert got[(d2,)].value is None
    # A later file revises d1 and fills d2; the restart resumes from the checkpoint.
    later = [("OVN_X", d1, 1.25, T0 + dt.timedelta(days=1)), ("OVN_X", d2, 2.0, T0 + dt.timedelta(days=1))]
    _write(spark, later, "rate_observations", str(src), "rate_observations_2")
    res = run_rates_stream(spark, str(src), "rate_observations_*.parquet", out, state, ck)
    rows = {r.obs_date: r for r in res.collect()}
    assert res.count() == 2
    assert rows[d1].value == 1.25 and rows[d1].versions == 2 and rows[d1].revised
    assert rows[d2].value == 2.0 and rows[d2].versions == 2 and rows[d2].revised
    # Running again with nothing new changes nothing.
    again = run_rates_stream(spark, str(src), "rate_observations_*.parquet", out, state, ck)
    assert sorted(again.collect()) == sorted(res.collect())


def _bar(symbol, venue, iv, t, o, h, lo, c, v, landed):
    return (symbol, venue, iv, t, o, h, lo, c, v, "y2m03", landed)


def test_hourly_stream_matches_brute_force(spark, tmp_path):
    src = tmp_path / "landing"
    src.mkdir()
    l0 = dt.datetime(2021, 3, 2, 0, 0)
    l1 = l0 + dt.timedelta(hours=1)
    b = dt.datetime(2021, 3, 1, 10, 0)
    rows1 = [
        _bar("AAA", "V1", 60, b, 10.0, 11.0, 9.0, 10.5, 100, l0),
        _bar("AAA", "V1", 60, b, 10.0, 11.0, 9.0, 10.5, 100, l0),          # exact repeat
        _bar("AAA", "V2", 15, b, 10.1, 10.9, 9.5, 10.2, 40, l0),
        _bar("AAA", "V2", 15, b + dt.timedelta(minutes=45), 10.2, 12.0, 10.0, 11.5, 30, l0),
        _bar("AAA", "V2", 15, b + dt.timedelta(minutes=30, seconds=30), 1.0, 99.0, 0.5, 50.0, 5, l0),  # off grid
        _bar("AAA", "V1", 60, b + dt.timedelta(hours=1), float("nan"), 11.0, 9.0, 10.0, None, l0),
        _bar("BBB", "V1", 60, b, 5.0, 4.0, 6.0, 5.0, 10, l0),              # high below low
        _bar("BBB", "V1", 5, b, 5.0, 6.0, 4.0, 5.5, 10, l0),
        _bar("AAA", "V1", 60, dt.datetime(2021, 3, 6, 10, 0), 1.0, 1.0, 1.0, 1.0, 1, l0),  # a Saturday
    ]
    _write(spark, rows1, "intraday_quotes", str(src), "intraday_quotes_1")
    closures = spark.createDataFrame([], expected_schema("exchange_closures"))
    cal = trading_calendar(spark, closures, "EQ", "2021-01-01", "2021-12-31")
    out, state, ck = str(tmp_path / "hourly"), str(tmp_path / "state"), str(tmp_path / "ck")
    run_hourly_stream(spark, str(src), "intraday_quotes_*.parquet", cal, out, state, ck)
    # A late restatement of the V1 bar lands in a second file.
    rows2 = [_bar("AAA", "V1", 60, b, 10.0, 13.0, 9.0, 12.0, 150, l1)]
    _write(spark, rows2, "intraday_quotes", str(src), "intraday_quotes_2")
    res = run_hourly_stream(spark, str(src), "intraday_quotes_*.parquet", cal, out, state, ck)
    got = {(r.symbol, r.hour): r for r in res.collect()}
    assert set(got) == {("AAA", b), ("AAA", b + dt.timedelta(hours=1)), ("BBB", b)}
    a = got[("AAA", b)]
    # Earliest bar 10:00: venue V1 wins the tie with V2; latest bar 10:45 on V2.
    assert (a.open, a.high, a.low, a.close, a.volume, a.n_venues) == (10.0, 13.0, 9.0, 11.5, 150, 2)
    a2 = got[("AAA", b + dt.timedelta(hours=1))]
    assert a2.open is None and a2.close == 10.0 and a2.volume is None
    bb = got[("BBB", b)]
    assert (bb.open, bb.high, bb.low, bb.volume, bb.n_venues) == (5.0, 6.0, 4.0, None, 1)


def test_key_texts_come_back_letter_for_letter(spark, tmp_path):
    src = tmp_path / "rate_observations.parquet"
    src.mkdir()
    codes = ["007", "12", "", "2021-03-01", "true", "a=b/c", "__HIVE_DEFAULT_PARTITION__"]
    day = dt.date(2021, 3, 1)
    for late in (0, 1):
        _write(spark, [(c, day, 1.0 + late, T0 + dt.timedelta(days=late)) for c in codes], "rate_observations", str(src), f"part-{late}")
        rows = stream_latest_rates(spark, str(tmp_path), str(tmp_path / "out")).collect()
        assert sorted((r.series_code, r.value, r.versions) for r in rows) == sorted((c, 1.0 + late, 1 + late) for c in codes)
    source = tmp_path / "bars"
    source.mkdir()
    _write(spark, [_bar("007", "A", 60, dt.datetime(2021, 3, 1, 10), 1.0, 2.0, 0.5, 1.5, 7, T0)], "intraday_quotes", str(source), "bars")
    cal = trading_calendar(spark, spark.createDataFrame([], expected_schema("exchange_closures")), "EQ", "2021-01-01", "2021-12-31")
    bars = run_hourly_stream(spark, str(source), "*.parquet", cal, *[str(tmp_path / n) for n in ("hourly", "state", "ck")])
    assert [r.symbol for r in bars.collect()] == ["007"]


def test_empty_table_gives_an_empty_result(spark, tmp_path):
    src = tmp_path / "landing"
    src.mkdir()
    _write(spark, [], "rate_observations", str(src), "rate_observations")
    assert stream_latest_rates(spark, str(src), str(tmp_path / "out")).count() == 0
