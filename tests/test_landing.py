"""Landing jobs write partitioned tables that reruns leave unchanged."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ticklake.operators.prepare import nan_as_null
from ticklake.plans import ledgers
from ticklake.plans.common import clean_daily, equity_calendar, table
from ticklake.sources.daily import DAILY_PRICE_COLS, daily_quarantine, land_daily_quotes
from ticklake.sources.intraday import land_intraday_slices, valid_bars
from ticklake.sources.tables import SchemaMismatch


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_land_daily_quotes_is_idempotent(spark, sf_tiny, tmp_path):
    cal = equity_calendar(spark, sf_tiny)
    raw = table(spark, sf_tiny, "daily_quotes")
    out, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    first = _rows(land_daily_quotes(raw, cal, out, quarantine).select(*clean_daily(spark, sf_tiny).columns))
    again = _rows(land_daily_quotes(raw, cal, out, quarantine).select(*clean_daily(spark, sf_tiny).columns))
    assert first == again == _rows(clean_daily(spark, sf_tiny))
    # The quarantine may be empty, so it is read with the schema it is written with.
    q = spark.read.schema(daily_quarantine(raw, cal).schema).parquet(quarantine)
    sessions = cal.where("is_trading_day").select(F.col("date").alias("trade_date"))
    assert q.join(sessions, "trade_date", "left_semi").count() == 0
    landed = nan_as_null(raw, DAILY_PRICE_COLS).distinct()
    assert q.count() == landed.join(sessions, "trade_date", "left_anti").count()


def test_land_daily_quotes_replaces_only_its_symbols(spark, sf_tiny, tmp_path):
    cal = equity_calendar(spark, sf_tiny)
    raw = table(spark, sf_tiny, "daily_quotes")
    out, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    land_daily_quotes(raw, cal, out, quarantine)
    one = raw.select("symbol").orderBy("symbol").first().symbol
    land_daily_quotes(raw.where(F.col("symbol") == one), cal, out, quarantine)
    assert _rows(spark.read.parquet(out).select(*clean_daily(spark, sf_tiny).columns)) == \
        _rows(clean_daily(spark, sf_tiny))


def test_land_intraday_slices_and_schema_check(spark, sf_tiny, tmp_path):
    cal = equity_calendar(spark, sf_tiny)
    quotes = table(spark, sf_tiny, "intraday_quotes")
    stored = land_intraday_slices(quotes, cal, str(tmp_path / "bars"), str(tmp_path / "bad"))
    assert stored.count() == valid_bars(quotes, cal).count()
    with pytest.raises(SchemaMismatch):
        land_intraday_slices(quotes.drop("landed_at"), cal, str(tmp_path / "bars2"), str(tmp_path / "bad2"))


def test_ledger_snapshot_rerun_changes_nothing(spark, sf_tiny, tmp_path):
    lines = ledgers.normalized(spark, sf_tiny)
    first = ledgers.write_ledger_snapshot(spark, lines, None, str(tmp_path / "s1"))
    second = ledgers.write_ledger_snapshot(spark, lines, str(tmp_path / "s1"), str(tmp_path / "s2"))
    assert _rows(first) == _rows(second) == _rows(ledgers.upsert_score_ledger(spark, sf_tiny))
