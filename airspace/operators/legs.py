"""Flight legs as spans of time that merge in any order.

A leg is a stretch of reports without a gap above ``gap_seconds``.  Reports in
one time slot no longer than the gap always belong to one leg, so a slot is
summed up as one span (combined map-side), and a busy aircraft shrinks to a few
spans an hour.  Spans merge wherever they overlap or lie within the gap.  The
result does not depend on the order in which reports arrive, and merging a span
twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airspace.functions.ordering import sort_key
from airspace.functions.timeparts import seconds_between


def _summary(last: Sequence[str], ties: Sequence[str]):
    """Of the reports or spans of a group: when it starts and ends, and the columns of the row at its end."""
    order = sort_key([("_end", "desc"), *[(c, "asc") for c in ties]])
    packed = F.min(F.struct(*order, F.col("end_time").alias("end_time"), *[F.col(c).alias(c) for c in last]))
    return F.min("start_time").alias("start_time"), packed.alias("_last")


def _summed(spans: DataFrame, keys: Sequence[str], extra: Sequence[str], last: Sequence[str], ties: Sequence[str]) -> DataFrame:
    grouped = spans.withColumn("_end", F.unix_micros("end_time")).groupBy(*keys, *extra).agg(*_summary(last, ties))
    return grouped.select(*keys, "start_time", "_last.end_time", *[f"_last.{c}" for c in last])


def report_spans(
    pos: DataFrame, keys: Sequence[str], last: Sequence[str] = (), ties: Sequence[str] = (), gap_seconds: int = 900
) -> DataFrame:
    """The spans of ``pos`` by time slot: ``keys``, ``start_time``, ``end_time`` and the ``last`` columns.

    These come from the row at ``end_time``; of several, from the smallest by
    ``ties`` (ascending, nulls last), which must be among ``last``.
    """
    slot = F.floor(F.unix_micros("ingestion_time") / F.lit(gap_seconds * 1_000_000))
    rows = pos.select(*keys, *last, slot.alias("_slot"), F.col("ingestion_time").alias("start_time"), F.col("ingestion_time").alias("end_time"))
    return _summed(rows, keys, ["_slot"], last, ties)


def merge_spans(
    spans: DataFrame, keys: Sequence[str], last: Sequence[str] = (), ties: Sequence[str] = (), gap_seconds: int = 900
) -> DataFrame:
    """Join the spans of each key that overlap or lie at most ``gap_seconds`` apart."""
    in_order = Window.partitionBy(*keys).orderBy("start_time", "end_time")
    before = F.max("end_time").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(seconds_between(F.col("start_time"), before) > gap_seconds, F.lit(True))
    numbered = spans.withColumn("_apart", apart.cast("long")).withColumn(
        "_leg", F.sum("_apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return _summed(numbered, keys, ["_leg"], last, ties)
