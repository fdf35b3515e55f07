"""DuckDB SQL that states the result of the jobs whose output SQL can express.

Each job's SQL lives in ``plans/sql/<what it computes>.sql`` and reads the
landed tables under their own names.  Statements share
common pieces through include markers (see ``INCLUDES``).  The tests run each statement in DuckDB
and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Job name -> SQL file that states its result.
JOB_SQL = {
    "trading_calendar": "equity_trading_calendar.sql",
    "ingest_daily_quotes": "clean_daily_bars.sql",
    "ingest_rates": "rate_panel.sql",
    "stream_latest_rates": "current_rates.sql",
    "stream_intraday_hourly": "hourly_bars_across_venues.sql",
    "ingest_intraday_slices": "consolidated_intraday_bars.sql",
    "null_counts": "intraday_null_counts.sql",
    "series_summary": "close_series_summary.sql",
    "difference": "close_differences.sql",
    "buy_and_hold": "buy_and_hold_value.sql",
    "rows_per_day": "intraday_rows_per_day.sql",
    "resample_mean": "hourly_close_means.sql",
    "date_features": "weekday_features.sql",
    "direction_label": "close_direction_labels.sql",
    "time_split": "chronological_split.sql",
    "slice_rows": "last_sessions.sql",
    "drop_peak": "without_first_peak.sql",
    "log_transform": "log_closes.sql",
    "filter_missing": "rows_with_missing_values.sql",
    "add_trading_days": "moved_trade_dates.sql",
    "count_trading_days": "symbol_session_counts.sql",
    "option_expiry_flags": "option_expiry_sessions.sql",
    "round_sig_figs": "rates_three_significant_figures.sql",
    "unpivot_yield_curves": "long_yield_curves.sql",
    "to_series": "daily_field_series.sql",
    "session_grid": "hourly_session_slots.sql",
    "band_backtest_sweep": "band_sweep_day_by_day.sql",
    "normalize_score_ledgers": "typed_ledger_lines.sql",
    "upsert_score_ledger": "current_ledger.sql",
    "top_models": "ten_best_specs.sql",
    "promote_best_model": "promoted_best_spec.sql",
    "spec_labels": "ledger_spec_labels.sql",
    "patch_observations": "patched_rate_vintage.sql",
    "lookback_range": "lookback_windows.sql",
    "validate_panel": "daily_panel_violations.sql",
    "flatten_option_chains": "option_contract_quotes.sql",
    "ingest_futures": "futures_next_session.sql",
    "random_split": "seeded_direction_split.sql",
    "union_dedup": "spot_then_futures_closes.sql",
    "forecast_scores": "random_walk_scores.sql",
    "interval_width": "band_width_share.sql",
    "acf": "close_autocorrelations.sql",
    "correlate_with": "close_rate_correlations.sql",
    "seasonal_decompose": "hourly_additive_parts.sql",
    "prediction_bands": "random_walk_bands.sql",
    "band_signals": "band_triggers.sql",
    "limit_fills": "band_limit_fills.sql",
    "best_strategy": "best_band_setting.sql",
    "profit_surface": "band_profit_grid.sql",
    "adf_test": "close_adf_statistics.sql",
    "series_histogram": "return_histograms.sql",
    "linear_trend": "close_linear_trends.sql",
    "correlation_matrix": "tenor_correlations.sql",
    "boxcox_transform": "volume_boxcox.sql",
    "future_dates": "next_sessions.sql",
    "fourier_features": "close_fourier_terms.sql",
    "last_completed_session": "completed_sessions.sql",
    "pending_specs": "grid_spec_status.sql",
    "portfolio_ledger": "band_ledger_rows.sql",
    "backtest_summary": "band_run_summary.sql",
    "compare_strategies": "strategy_against_holding.sql",
    "audit_intraday_slices": "intraday_slice_audit.sql",
    "assign_calendar": "hourly_bars_on_grid.sql",
    "join_exog": "close_rate_regressors.sql",
    "robust_scale": "robust_scaled_features.sql",
    "point_in_time_rates": "rates_known_before_session.sql",
    "history_with_forecast": "closes_and_drift_forecast.sql",
    "land_daily_quotes": "clean_and_rejected_daily.sql",
    "land_history_slices": "bars_by_lookback.sql",
}


# Jobs whose SQL agrees only to rounding: averages summed in another order,
# exp/ln from another math library, a day-by-day replay whose running
# products multiply in another order than the window form, and statistics
# (deviations, correlations, moving averages) accumulated in another order.
APPROXIMATE = {"resample_mean", "log_transform", "band_backtest_sweep", "forecast_scores", "interval_width",
               "acf", "correlate_with", "seasonal_decompose", "prediction_bands", "band_signals", "limit_fills",
               "best_strategy", "profit_surface", "adf_test", "series_histogram", "linear_trend",
               "correlation_matrix", "boxcox_transform", "fourier_features", "portfolio_ledger",
               "backtest_summary", "compare_strategies", "robust_scale", "history_with_forecast"}

# Shared pieces a statement can include: ``-- @calendar`` inserts the
# calendar CTEs; ``-- @clean_daily`` and ``-- @consolidated`` insert the
# whole statement of the clean daily bars or consolidated intraday bars.
INCLUDES = {
    "-- @calendar": "calendar_ctes.sql",
    "-- @clean_daily": "clean_daily_bars.sql",
    "-- @consolidated": "consolidated_intraday_bars.sql",
    "-- @typed_ledger": "typed_ledger_lines.sql",
    "-- @current_ledger": "current_ledger.sql",
    "-- @futures_next": "futures_next_session.sql",
    "-- @rw_predictions": "random_walk_predictions.sql",
    "-- @lookback_windows": "lookback_windows.sql",
    "-- @rate_panel": "rate_panel.sql",
    "-- @band_sweep": "band_sweep_day_by_day.sql",
    "-- @next_sessions": "next_sessions.sql",
    "-- @band_ledger": "band_ledger_day_by_day.sql",
}
# Calendar CTEs extended through 2031, for statements that look past the history.
EXTENDED_CALENDAR = {"range(1993, 2022)": "range(1993, 2032)",
                     "TIMESTAMP '2022-01-01'": "TIMESTAMP '2032-01-01'"}


def load_sql(file_name: str) -> str:
    text = (SQL_DIR / file_name).read_text()
    if "-- @calendar_to_2031" in text:
        ctes = load_sql("calendar_ctes.sql")
        for old, new in EXTENDED_CALENDAR.items():
            ctes = ctes.replace(old, new)
        text = text.replace("-- @calendar_to_2031", ctes)
    for marker, included in INCLUDES.items():
        if marker in text:
            text = text.replace(marker, load_sql(included))
    return text


def expected_sql(exact_only: bool = False) -> dict[str, str]:
    """SQL per job; ``exact_only`` leaves out jobs that agree only to rounding."""
    return {job: load_sql(name) for job, name in JOB_SQL.items()
            if (SQL_DIR / name).exists() and not (exact_only and job in APPROXIMATE)}
