"""Ordered scans per key that stay bounded when one key is very large.

A window partitioned by aircraft alone puts every report of a busy aircraft
in one task.  These helpers order by time in two levels instead:

* within (key, UTC day) an ordinary window, which holds at most one day of
  the key's distinct times;
* across days, a summary with one row per (key, day), whose window holds one
  row per day.

Callers first reduce raw rows to one row per (key, time) with an aggregate
(combined map-side), so a level never sees more than one row per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airspace.functions.timeparts import utc_day
from airspace.plans.workspace import workspace_root

_DAY = "_seq_day"


def materialize(df: DataFrame) -> DataFrame:
    """Write a reduced table to the checkpoint folder and continue from it.

    The per-(key, time) tables below feed several branches of one plan;
    without a cut each branch would rescan and re-aggregate the raw rows.
    The checkpoint is reliable storage, so a lost executor costs a re-read,
    not a recomputation from the source.
    """
    context = df.sparkSession.sparkContext
    folder = workspace_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def _with_day(df: DataFrame, t: str) -> DataFrame:
    return df if _DAY in df.columns else df.withColumn(_DAY, utc_day(t))


def previous_in_key(
    df: DataFrame, keys: Sequence[str], t: str, values: Sequence[str] = (), keep_day: bool = False
) -> DataFrame:
    """Add ``prev_<t>`` and ``prev_<v>``: the row at the previous ``t`` of the same key.

    ``df`` must hold at most one row per (keys, t).  The first row of a key
    gets NULLs.  With ``keep_day`` the day bucket column stays, so a
    following ``running_sum`` reuses the same partitioning.
    """
    keys, values = list(keys), list(values)
    carried = [t, *values]
    base = _with_day(df, t)
    w = Window.partitionBy(*keys, _DAY).orderBy(t)
    d = base
    for c in carried:
        d = d.withColumn(f"_in_{c}", F.lag(c).over(w))

    # The day summary comes from the input rows, not the windowed ones, so
    # the window stage is computed once.
    last = F.max(F.struct(*[F.col(c).alias(c) for c in carried]))
    days = base.groupBy(*keys, _DAY).agg(last.alias("_last"))
    wd = Window.partitionBy(*keys).orderBy(_DAY)
    days = days.select(*keys, _DAY, F.lag("_last").over(wd).alias("_prev_day_last"))

    joined = d.join(days, [*keys, _DAY], "left")
    first_of_day = F.col(f"_in_{t}").isNull()
    out = joined
    for c in carried:
        out = out.withColumn(
            f"prev_{c}",
            F.when(first_of_day, F.col(f"_prev_day_last.{c}")).otherwise(F.col(f"_in_{c}")),
        )
    dropped = ["_prev_day_last", *[f"_in_{c}" for c in carried]]
    return out.drop(*dropped) if keep_day else out.drop(_DAY, *dropped)


def running_sum(
    df: DataFrame, keys: Sequence[str], t: str, weight: str, out: str, inclusive: bool = True
) -> DataFrame:
    """Add ``out``: the cumulative sum of ``weight`` per key in ``t`` order.

    ``df`` must hold at most one row per (keys, t).  With ``inclusive`` the
    row's own weight is part of its sum.
    """
    keys = list(keys)
    d = _with_day(df, t)
    w = Window.partitionBy(*keys, _DAY).orderBy(t).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_local", F.sum(weight).over(w))

    days = d.groupBy(*keys, _DAY).agg(F.sum(weight).alias("_day_total"))
    wd = Window.partitionBy(*keys).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*keys, _DAY, F.coalesce(F.sum("_day_total").over(wd), F.lit(0)).alias("_offset"))

    joined = d.join(days, [*keys, _DAY], "left")
    total = F.col("_offset") + F.col("_local")
    if not inclusive:
        total = total - F.col(weight)
    return joined.withColumn(out, total).drop(_DAY, "_local", "_offset")


def row_sequence(
    rows: DataFrame, key: str, t: str, tiebreak: Sequence[str], out: str = "seq"
) -> DataFrame:
    """Number each key's rows from 1 by ``t`` then ``tiebreak`` (ascending, NULLs last).

    Rows equal in every ordering column each get their own number.  The
    numbering inside one (key, t) group is a window over that group only;
    the offset of the group is a running count over the per-(key, t) counts.
    """
    w = Window.partitionBy(key, t).orderBy(*[F.asc_nulls_last(c) for c in tiebreak])
    local = rows.withColumn("_rn", F.row_number().over(w))
    counts = materialize(rows.groupBy(key, t).agg(F.count(F.lit(1)).alias("_n")))
    offsets = running_sum(counts, [key], t, "_n", "_before", inclusive=False).drop("_n")
    seq = local.join(offsets, [key, t], "inner")
    return seq.withColumn(out, (F.col("_before") + F.col("_rn")).cast("int")).drop("_rn", "_before")


def latest_as_of(
    events: DataFrame, facts: DataFrame, key: str, t: str, values: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """``events`` with the ``values`` of the latest fact about their key that is not later than they are.

    Both tables have the columns ``key`` and ``t``; of several facts at one
    time the one with the largest ``order`` columns counts.  Events without a
    key, or before the first fact, get NULLs.  Facts about a key are looked up
    within a UTC day; only the last of each day is passed on to later days, so
    a busy key is spread over tasks by day.
    """
    fact = F.struct(t, *order, *values)
    known = facts.where(F.col(key).isNotNull()).groupBy(key, t).agg(F.max(fact).alias("_fact"))
    rows = _with_day(events.select(key, t, F.struct(*events.columns).alias("_event")).unionByName(known, allowMissingColumns=True), t)

    days = rows.groupBy(key, _DAY).agg(F.max("_fact").alias("_last"))
    earlier = Window.partitionBy(key).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(F.col(key).alias("_of"), F.col(_DAY).alias("_on"), F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))

    # At equal times the range frame takes the fact along with the event.
    so_far = Window.partitionBy(key, _DAY).orderBy(t).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("_today", F.max("_fact").over(so_far)).where(F.col("_event").isNotNull())
    joined = found.join(carried, (F.col(key) == F.col("_of")) & (F.col(_DAY) == F.col("_on")), "left")
    latest = joined.select("_event", F.coalesce("_today", "_carried").alias("_latest"))
    return latest.select("_event.*", *[F.col(f"_latest.{v}").alias(v) for v in values])
