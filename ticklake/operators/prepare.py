"""Series preparation: dedup of landed versions, alignment to sessions, gap filling,
differences, splits, slices and unions.

Every operator here works per series through ``Window.partitionBy(keys)``, so a
series is processed by one task while the panel of series spreads over the
cluster.  A series is bounded by its time span (at most a few thousand daily
rows, or about half a million one-minute bars over the intraday window), so a
single task never holds more than one series' history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticklake.functions.columns import nan_to_null
from ticklake.operators.calendar import sessions


def latest_version(df: DataFrame, keys: list[str], order_col: str, value_cols: list[str],
                   versions_col: str | None = None) -> DataFrame:
    """Keep one row per key: the one with the greatest ``order_col``.

    Exact repeats collapse to one.  Ties on ``order_col`` between distinct rows
    are broken by the value columns so the result does not depend on row
    order.  This is a hash aggregate with map-side partial aggregation, so only
    one candidate per key and map task crosses the shuffle.  With
    ``versions_col`` the number of distinct rows of the key is kept too.
    """
    packed = F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in value_cols])
    aggs = [F.max(packed).alias("_best")]
    if versions_col:
        aggs.append(F.size(F.collect_set(packed)).cast("int").alias(versions_col))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, F.col("_best._o").alias(order_col), *[F.col(f"_best.{c}").alias(c) for c in value_cols]]
    if versions_col:
        cols.append(versions_col)
    return out.select(*cols)


def nan_as_null(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: nan_to_null(c) for c in cols})


def align_to_sessions(df: DataFrame, keys: list[str], ts: str, cal: DataFrame) -> DataFrame:
    """One row per session from each series' first to its last ``ts``.

    ``df`` must hold only session dates, one row per key and date.  Each row
    is numbered with its session through the broadcast calendar and emits
    itself plus the sessions up to the series' next row (a ``lead`` over the
    series), so the grid needs neither a second pass over ``df`` nor a join
    back to it.  Rows added this way have null values and ``_filled`` true.
    """
    nos = F.broadcast(sessions(cal).select(F.col("date").alias("_d"), F.col("day_no").alias("_no")))
    values = [c for c in df.columns if c not in keys and c != ts]
    numbered = df.join(nos, df[ts] == nos["_d"]).drop("_d", ts)
    nxt = F.lead("_no").over(Window.partitionBy(*keys).orderBy("_no"))
    spread = (numbered.withColumn("_next", nxt)
              .withColumn("_k", F.explode(F.sequence(F.col("_no"), F.coalesce(F.col("_next") - 1, F.col("_no"))))))
    own = F.col("_k") == F.col("_no")
    dates = nos.select(F.col("_d").alias(ts), F.col("_no").alias("_k"))
    return (spread.join(dates, "_k")
            .select(*keys, ts, *[F.when(own, F.col(c)).alias(c) for c in values], (~own).alias("_filled")))


def interpolate_by_position(df: DataFrame, keys: list[str], order_col: str,
                            cols: list[str], as_double: list[str] | None = None) -> DataFrame:
    """Linear fill by row position within each series.

    An inner gap takes the straight line between its nearest known neighbours;
    trailing gaps take the last known value; leading gaps stay null.  The
    forward neighbour comes from a descending running frame rather than a
    frame ending at UNBOUNDED FOLLOWING, which Spark evaluates in quadratic
    time.
    """
    as_double = as_double or []
    out = df.withColumns({c: F.col(c).cast("double") for c in as_double})
    fwd = Window.partitionBy(*keys).orderBy(F.col(order_col).asc())
    run_f = fwd.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_b = Window.partitionBy(*keys).orderBy(F.col(order_col).desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = out.withColumn("_pos", F.row_number().over(fwd))
    prev_cols, next_cols = {}, {}
    for c in cols:
        prev_cols[f"_pv_{c}"] = F.last(F.col(c), ignorenulls=True).over(run_f)
        prev_cols[f"_pp_{c}"] = F.last(F.when(F.col(c).isNotNull(), F.col("_pos")), ignorenulls=True).over(run_f)
    out = out.withColumns(prev_cols)
    for c in cols:
        next_cols[f"_nv_{c}"] = F.last(F.col(c), ignorenulls=True).over(run_b)
        next_cols[f"_np_{c}"] = F.last(F.when(F.col(c).isNotNull(), F.col("_pos")), ignorenulls=True).over(run_b)
    out = out.withColumns(next_cols)
    filled = {}
    for c in cols:
        pv, pp, nv, np_ = (F.col(f"_{k}_{c}") for k in ("pv", "pp", "nv", "np"))
        filled[c] = (F.when(F.col(c).isNotNull(), F.col(c))
                     .when(pv.isNull(), F.lit(None))
                     .when(nv.isNull(), pv)
                     .otherwise((nv - pv) / (np_ - pp) * (F.col("_pos") - pp) + pv))
    out = out.withColumns(filled)
    return out.drop("_pos", *prev_cols.keys(), *next_cols.keys())


def row_index(df: DataFrame, keys: list[str], ts: str, name: str = "row_index") -> DataFrame:
    """Zero-based position of each row in its series."""
    w = Window.partitionBy(*keys).orderBy(ts)
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("bigint"))


def difference(df: DataFrame, keys: list[str], ts: str, col: str, times: int = 1,
               prefix: str = "d") -> DataFrame:
    """First to ``times``-th differences of ``col``: columns ``d1 .. d{times}``."""
    w = Window.partitionBy(*keys).orderBy(ts)
    prev = col
    out = df
    for i in range(1, times + 1):
        name = f"{prefix}{i}"
        out = out.withColumn(name, F.col(prev) - F.lag(prev).over(w))
        prev = name
    return out


def time_split(df: DataFrame, keys: list[str], ts: str, train_fraction: float = 0.8,
               rounding: str = "half_even") -> DataFrame:
    """Chronological train/test split; ``part`` is 'train' or 'test'.

    The first round(fraction*n) rows are training rows; ``rounding`` is
    'half_even' or 'floor'.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    cut = F.bround(n * F.lit(train_fraction), 0) if rounding == "half_even" else F.floor(n * F.lit(train_fraction))
    return (df.withColumn("row_index", (F.row_number().over(w) - 1).cast("bigint"))
            .withColumn("part", F.when(F.col("row_index") < cut, F.lit("train")).otherwise(F.lit("test"))))


def direction_label(df: DataFrame, keys: list[str], ts: str, col: str, name: str = "label") -> DataFrame:
    """1 when the value is flat or up against the previous row, else 0; first row 0."""
    w = Window.partitionBy(*keys).orderBy(ts)
    diff = F.col(col) - F.lag(col).over(w)
    return df.withColumn(name, F.when(diff >= 0, 1).otherwise(0).cast("int"))


def slice_rows(df: DataFrame, keys: list[str], ts: str, n: int, from_end: bool = True) -> DataFrame:
    """Keep the first or last ``n`` rows of each series, re-indexed oldest first."""
    order = F.col(ts).desc() if from_end else F.col(ts).asc()
    w = Window.partitionBy(*keys).orderBy(order)
    kept = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
    return row_index(kept, keys, ts).withColumn("row_index", F.col("row_index").cast("int"))


def drop_peak(df: DataFrame, keys: list[str], ts: str, col: str) -> DataFrame:
    """Remove each series' first maximum of ``col`` (earliest among ties)."""
    w = Window.partitionBy(*keys).orderBy(F.col(col).desc(), F.col(ts).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") > 1).drop("_rn")


def union_dedup(frames: list[DataFrame], keys: list[str], priority_col: str = "priority",
                tie_cols: list[str] | None = None) -> DataFrame:
    """Union several sources and keep, per key, the row of the lowest priority.

    ``tie_cols`` break ties within a priority.  A min over a struct is a hash
    aggregate, so no per-key sort is needed.
    """
    tie_cols = tie_cols or []
    u = frames[0]
    for f in frames[1:]:
        u = u.unionByName(f, allowMissingColumns=True)
    rest = [c for c in u.columns if c not in keys and c != priority_col and c not in tie_cols]
    packed = F.struct(F.col(priority_col).alias("_p"), *[F.col(c) for c in tie_cols], *[F.col(c) for c in rest])
    return u.groupBy(*keys).agg(F.min(packed).alias("_m")).select(
        *keys, *[F.col(f"_m.{c}").alias(c) for c in tie_cols + rest])


def truncate_range(df: DataFrame, ts: str, start=None, end=None) -> DataFrame:
    """Keep rows with ``start <= ts <= end``; either bound may be omitted."""
    cond: Column = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts) >= F.lit(start).cast(df.schema[ts].dataType))
    if end is not None:
        cond = cond & (F.col(ts) <= F.lit(end).cast(df.schema[ts].dataType))
    return df.where(cond)


def to_series(df: DataFrame, id_cols: list[str], ts: str, fields: list[str],
              series_col: str = "series_id", sep: str = "_") -> DataFrame:
    """Unpivot bar fields into a long panel named ``<id><sep><field>``; nulls dropped."""
    long = df.unpivot([*id_cols, ts], fields, "_field", "value")
    return (long.where(F.col("value").isNotNull())
            .select(F.concat_ws(sep, *[F.col(c) for c in id_cols], F.col("_field")).alias(series_col),
                    F.col(ts).alias("ts"), F.col("value").cast("double").alias("value")))


def join_lagged(left: DataFrame, right: DataFrame, keys: list[str], date_col: str, cal: DataFrame,
                n: int = 1) -> DataFrame:
    """Left-join ``right`` moved forward ``n`` sessions onto ``left``.

    Pairs, for example, the previous session's futures bar with today's
    price.  The move goes through the calendar's session numbers, so gaps
    in ``right`` are not bridged the way a row ``lag`` would bridge them.
    """
    nos = F.broadcast(sessions(cal).select(F.col("date").alias("_d"), F.col("day_no").alias("_no")))
    moved = (right.join(nos, right[date_col] == nos["_d"]).drop("_d")
             .withColumn("_no", F.col("_no") + F.lit(int(n)))
             .join(nos, "_no").drop("_no", date_col).withColumnRenamed("_d", date_col))
    return left.join(moved, [*keys, date_col], "left")


def join_by_step(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    """Line up tables that share ``keys + ['step']`` (future dates, known flags, forecasts)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, [*keys, "step"], "inner")
    return out


def append_forecast(history: DataFrame, forecast: DataFrame) -> DataFrame:
    """History and forecast rows in one table, told apart by ``kind``."""
    return (history.withColumn("kind", F.lit("history"))
            .unionByName(forecast.withColumn("kind", F.lit("forecast")), allowMissingColumns=True))
