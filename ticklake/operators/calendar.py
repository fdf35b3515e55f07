"""Exchange calendars: holidays, sessions, intraday slots and session arithmetic.

A calendar is a small dimension table ``(date, is_trading_day, day_no)`` with
one row per calendar day.  ``day_no`` counts sessions from the calendar start
up to and including the date, so a closed day repeats the previous session's
number.  Moving n sessions, rolling a closed day forward or counting sessions
in a range all become equi-joins or subtraction on ``day_no``.

The calendar's size is fixed by its date span (at most 366 rows per year),
never by the fact data, so it is broadcast to joins against fact tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Slots of the extended equity day: bar starts from 05:00 up to 20:59.
DAY_OPEN_MINUTE = 5 * 60
DAY_CLOSE_MINUTE = 21 * 60
# Broadcast bound for calendar-sized tables: 200 years of days.
MAX_CALENDAR_DAYS = 200 * 366

# Recurring equity-market holidays, one expression per rule and year ``y``.
# New Year's Day, Independence Day and Christmas move to Friday from a
# Saturday and to Monday from a Sunday, except that a Saturday New Year's Day
# gives no holiday.  Martin Luther King Day counts from 1998.
RECURRING_HOLIDAYS = [
    ("new_years_day",
     "CASE weekday(make_date(y, 1, 1)) WHEN 5 THEN NULL "
     "WHEN 6 THEN date_add(make_date(y, 1, 1), 1) ELSE make_date(y, 1, 1) END"),
    ("martin_luther_king_day",
     "CASE WHEN y >= 1998 THEN date_add(next_day(make_date(y - 1, 12, 31), 'MO'), 14) END"),
    ("presidents_day", "date_add(next_day(make_date(y, 1, 31), 'MO'), 14)"),
    ("good_friday", "date_sub(easter, 2)"),
    ("memorial_day", "next_day(make_date(y, 5, 24), 'MO')"),
    ("independence_day",
     "CASE weekday(make_date(y, 7, 4)) WHEN 5 THEN make_date(y, 7, 3) "
     "WHEN 6 THEN make_date(y, 7, 5) ELSE make_date(y, 7, 4) END"),
    ("labor_day", "next_day(make_date(y, 8, 31), 'MO')"),
    ("thanksgiving_day", "date_add(next_day(make_date(y, 10, 31), 'TH'), 21)"),
    ("christmas_day",
     "CASE weekday(make_date(y, 12, 25)) WHEN 5 THEN make_date(y, 12, 24) "
     "WHEN 6 THEN make_date(y, 12, 26) ELSE make_date(y, 12, 25) END"),
]


def _as_date(d) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d))


def easter_sunday(year_col: str = "y"):
    """Gregorian Easter Sunday by the anonymous (Meeus/Jones/Butcher) algorithm."""
    y = F.col(year_col)
    a = y % 19
    b = F.floor(y / 100)
    c = y % 100
    d = F.floor(b / 4)
    e = b % 4
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = (a * 19 + b - d - g + 15) % 30
    i = F.floor(c / 4)
    k = c % 4
    ll = (F.lit(32) + e * 2 + i * 2 - h - k) % 7
    m = F.floor((a + h * 11 + ll * 22) / 451)
    s = h + ll - m * 7 + 114
    return F.make_date(y, F.floor(s / 31).cast("int"), (s % 31 + 1).cast("int"))


def recurring_holidays(spark: SparkSession, start_year: int, end_year: int) -> DataFrame:
    """One row per recurring holiday date: ``(date, holiday)``."""
    years = (spark.range(start_year, end_year + 1)
             .select(F.col("id").cast("int").alias("y"))
             .withColumn("easter", easter_sunday("y")))
    pairs = ", ".join(f"'{name}', {expr}" for name, expr in RECURRING_HOLIDAYS)
    return (years.selectExpr(f"stack({len(RECURRING_HOLIDAYS)}, {pairs}) AS (holiday, date)")
            .where(F.col("date").isNotNull())
            .select("date", "holiday"))


def closed_days(closures: DataFrame, market: str) -> DataFrame:
    """Distinct one-off closed dates of a market from the closure table."""
    return (closures.where((F.col("market") == market) & (F.col("kind") == "closed"))
            .select(F.col("closure_date").alias("date")).distinct())


def early_closes(closures: DataFrame, market: str) -> DataFrame:
    """``(date, close_time)`` of early-close days; the earliest close wins."""
    return (closures.where((F.col("market") == market) & (F.col("kind") == "early_close"))
            .groupBy(F.col("closure_date").alias("date"))
            .agg(F.min("close_time").alias("close_time")))


def trading_calendar(spark: SparkSession, closures: DataFrame, market: str = "EQ",
                     start="1993-01-01", end="2021-12-31") -> DataFrame:
    """One row per calendar day from start to end: ``(date, is_trading_day, day_no)``.

    A trading day is a weekday that is neither a recurring holiday nor a
    'closed' row of the closure table for ``market``; early closes stay open.
    """
    start, end = _as_date(start), _as_date(end)
    n_days = (end - start).days + 1
    if n_days <= 0 or n_days > MAX_CALENDAR_DAYS:
        raise ValueError(f"calendar span of {n_days} days is outside 1..{MAX_CALENDAR_DAYS}")
    days = spark.range(n_days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    off = (recurring_holidays(spark, start.year, end.year).select("date")
           .unionByName(closed_days(closures, market))
           .distinct()
           .withColumn("off", F.lit(True)))
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.join(F.broadcast(off), "date", "left")
            .select("date", ((F.weekday("date") < 5) & F.col("off").isNull()).alias("is_trading_day"))
            .withColumn("day_no", F.sum(F.col("is_trading_day").cast("int")).over(w).cast("int")))


def is_trading_day(df: DataFrame, date_col: str, cal: DataFrame, keep_only: bool = False) -> DataFrame:
    """Flag rows whose date is a session (``is_trading_day``), or keep only those rows."""
    s = F.broadcast(sessions(cal).select(F.col("date").alias("_d")))
    if keep_only:
        return df.join(s, df[date_col] == s["_d"], "left_semi")
    flagged = s.withColumn("is_trading_day", F.lit(True))
    return (df.join(flagged, df[date_col] == flagged["_d"], "left").drop("_d")
            .withColumn("is_trading_day", F.coalesce("is_trading_day", F.lit(False))))


def sessions(cal: DataFrame) -> DataFrame:
    """Trading days only: ``(date, day_no)``; ``day_no`` is unique here."""
    return cal.where("is_trading_day").select("date", "day_no")


def session_slots(cal: DataFrame, closures: DataFrame, interval_min, market: str = "EQ") -> DataFrame:
    """Per session, how many bar slots of ``interval_min`` minutes it holds.

    ``interval_min`` may be a literal or a column name already on ``cal``.
    Returns ``(date, day_no, close_min, n_slots)`` (plus any extra columns of
    ``cal``).  Slots start at 05:00 and must start before the close: 21:00
    normally, ``close_time`` on early-close days.
    """
    iv = F.col(interval_min) if isinstance(interval_min, str) else F.lit(int(interval_min))
    close_min = F.coalesce(F.col("close_time"), F.lit(DAY_CLOSE_MINUTE))
    full = F.floor(F.lit(DAY_CLOSE_MINUTE - DAY_OPEN_MINUTE) / iv)
    needed = F.ceil((F.least(close_min, F.lit(DAY_CLOSE_MINUTE)) - DAY_OPEN_MINUTE) / iv)
    return (cal.where("is_trading_day")
            .join(F.broadcast(early_closes(closures, market)), "date", "left")
            .withColumn("close_min", close_min.cast("int"))
            .withColumn("n_slots", F.greatest(F.lit(0), F.least(full, needed)).cast("int"))
            .drop("close_time", "is_trading_day"))


def slot_time(date_col, minute_col):
    """Bar start timestamp (without zone) from a date and minutes after midnight."""
    return (F.col(date_col).cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.lit(0), F.col(minute_col) if isinstance(minute_col, str)
                                 else minute_col, F.lit(0)))


def session_grid(cal: DataFrame, closures: DataFrame, interval_min: int, start, end,
                 market: str = "EQ") -> DataFrame:
    """Every intraday bar slot of each session in [start, end]: ``(bar_time, session, slot_no)``."""
    slots = (session_slots(cal.where(F.col("date").between(F.lit(_as_date(start)), F.lit(_as_date(end)))),
                           closures, interval_min, market)
             .where(F.col("n_slots") > 0))
    return (slots.select("date", F.explode(F.sequence(F.lit(0), F.col("n_slots") - 1)).alias("slot_no"))
            .withColumn("minute", F.lit(DAY_OPEN_MINUTE) + F.col("slot_no") * F.lit(int(interval_min)))
            .select(slot_time("date", "minute").alias("bar_time"),
                    F.col("date").alias("session"),
                    F.col("slot_no").cast("int").alias("slot_no")))


def roll_forward_no(cal_day_no, is_trading):
    """Session number of a date after rolling a closed day forward."""
    return F.when(is_trading, cal_day_no).otherwise(cal_day_no + 1)


def add_trading_days(df: DataFrame, date_col: str, n_col: str, cal: DataFrame,
                     out_col: str = "target") -> DataFrame:
    """Move ``date_col`` by ``n_col`` sessions; a closed date first rolls forward.

    ``out_col`` is null when the date or the result lies outside the calendar.
    """
    c = F.broadcast(cal.select(F.col("date").alias("_d"), F.col("day_no").alias("_no"),
                               F.col("is_trading_day").alias("_open")))
    s = F.broadcast(sessions(cal).select(F.col("date").alias(out_col), F.col("day_no").alias("_target_no")))
    moved = (df.join(c, df[date_col] == c["_d"], "left")
             .withColumn("_target_no", roll_forward_no(F.col("_no"), F.col("_open")) + F.col(n_col))
             .drop("_d", "_no", "_open"))
    return moved.join(s, "_target_no", "left").drop("_target_no")


def local_time(ts_col: str, tz: str, session_tz: str):
    """Wall-clock time in ``tz`` of an instant column, as a timestamp in the session zone."""
    return F.from_utc_timestamp(F.to_utc_timestamp(F.col(ts_col), session_tz), tz)


def last_completed_session(df: DataFrame, ts_col: str, cal: DataFrame, session_tz: str,
                           tz: str = "America/New_York", close_hour: int = 17,
                           out_col: str = "session") -> DataFrame:
    """Most recent session whose close had passed at each instant of ``ts_col``.

    The local date counts when it is a session and the local time is strictly
    after ``close_hour``; otherwise the answer is the previous session.
    """
    c = F.broadcast(cal.select(F.col("date").alias("_d"), F.col("day_no").alias("_no"),
                               F.col("is_trading_day").alias("_open")))
    s = F.broadcast(sessions(cal).select(F.col("date").alias(out_col), F.col("day_no").alias("_want")))
    local = df.withColumn("_local", local_time(ts_col, tz, session_tz)) \
        .withColumn("_ld", F.to_date("_local"))
    after_close = F.col("_local") > (F.col("_ld").cast("timestamp") + F.make_dt_interval(
        F.lit(0), F.lit(close_hour), F.lit(0), F.lit(0)))
    picked = (local.join(c, local["_ld"] == c["_d"], "left")
              .withColumn("_want", F.when(F.col("_open") & after_close, F.col("_no"))
                          .when(F.col("_open"), F.col("_no") - 1)
                          .otherwise(F.col("_no"))))
    return picked.join(s, "_want", "left").drop("_local", "_ld", "_d", "_no", "_open", "_want")


def lookback_range(as_of: DataFrame, years: list[int], cal: DataFrame,
                   history_start="1993-01-29") -> DataFrame:
    """Lookback start and end for each ``as_of`` date and number of years.

    The start is 1 May of ``year(as_of) - years`` rolled forward to a session,
    floored at ``history_start``; ``years = 0`` means all history.
    """
    floor = F.lit(_as_date(history_start))
    grid = as_of.select("as_of", F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("years"))
    raw = F.when(F.col("years") == 0, floor).otherwise(
        F.greatest(F.make_date(F.year("as_of") - F.col("years"), F.lit(5), F.lit(1)), floor))
    rolled = add_trading_days(grid.withColumn("_cand", raw).withColumn("_zero", F.lit(0)),
                              "_cand", "_zero", cal, "start")
    return rolled.select(
        "as_of", "years",
        F.when(F.col("years") == 0, F.lit("All")).otherwise(F.concat(F.col("years").cast("string"), F.lit("Y")))
        .alias("label"),
        "start", F.col("as_of").alias("end"))


def sessions_through(cal: DataFrame, date_col: str, out_col: str, df: DataFrame) -> DataFrame:
    """Attach the number of sessions up to and including ``date_col`` (0 before the calendar)."""
    c = F.broadcast(cal.select(F.col("date").alias("_d"), F.col("day_no").alias(out_col)))
    return df.join(c, df[date_col] == c["_d"], "left").drop("_d")


def future_dates(last_rows: DataFrame, keys: list[str], last_col: str, n_col: str, h: int,
                 cal: DataFrame) -> DataFrame:
    """Next ``h`` sessions after each series' last date, continuing its row index.

    ``last_rows`` has one row per series with its last date and row count.
    Returns ``keys + (step, ts, row_index)``.
    """
    if h <= 0:
        raise ValueError("horizon h must be positive")
    with_no = sessions_through(cal, last_col, "_last_no", last_rows)
    steps = with_no.select(*keys, n_col, "_last_no",
                           F.explode(F.sequence(F.lit(1), F.lit(int(h)))).alias("step"))
    s = F.broadcast(sessions(cal).select(F.col("date").alias("ts"), F.col("day_no").alias("_no")))
    return (steps.join(s, steps["_last_no"] + steps["step"] == s["_no"], "left")
            .select(*keys, F.col("step").cast("int").alias("step"), "ts",
                    (F.col(n_col) - 1 + F.col("step")).cast("bigint").alias("row_index")))


def option_expiry_flags(cal: DataFrame, start, end) -> DataFrame:
    """0/1 per session in [start, end]: Monday, Wednesday and Friday expiries.

    A closed Monday moves to the next session; a closed Wednesday or Friday
    to the previous one.  Flags are computed on the whole calendar and then
    cut to the range, so moves across the range edges are honoured.
    """
    s = sessions(cal)
    expiry = (cal.where(F.weekday("date").isin(0, 2, 4))
              .select(F.when(F.col("is_trading_day"), F.col("day_no"))
                      .when(F.weekday("date") == 0, F.col("day_no") + 1)
                      .otherwise(F.col("day_no")).alias("day_no"))
              .distinct()
              .withColumn("flag", F.lit(1)))
    return (s.where(F.col("date").between(F.lit(_as_date(start)), F.lit(_as_date(end))))
            .join(F.broadcast(expiry), "day_no", "left")
            .select("date", F.coalesce("flag", F.lit(0)).cast("int").alias("flag")))
