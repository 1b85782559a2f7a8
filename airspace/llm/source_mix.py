"""Mix sources to target weights by capped water-filling.

Sources share a word budget by weight, but none may repeat its documents more
than a given number of times.  A source that would exceed that cap is held at
it, and the excess goes to the others by weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airspace.llm.storage import stored
from airspace.llm.words import word_count
from airspace.sources.tables import read_table

#: Hash ranges a source's documents are dealt into; only one range per source is ever sorted.
SLICES = 4096


def cycled_weights(sources: DataFrame, source: str, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, ordered by code point with null last, the ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last(source))) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(values, place % len(weights)))


def water_fill(sources: DataFrame, source: str, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size`` and ``weight``.

    The targets add up to ``budget`` times all sizes, shared by weight, except
    that a source stops at ``max_epochs * source_size``.  Ordered by the level
    (words per unit of weight) at which they stop, the capped sources come
    first, so running sums find the final level without iterating.  If every
    source stops, the mix is smaller than the budget.  A source of size 0 or
    weight 0 gets 0.
    """
    used = F.col("weight") > 0
    cap = F.when(used, F.col("source_size") * F.lit(float(max_epochs))).otherwise(F.lit(0.0))
    order = Window.orderBy("_level", source)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(whole) * F.lit(float(budget))
    left = total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weights = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sources.withColumn("_cap", cap)
        .withColumn("_level", F.when(used, F.col("_cap") / F.col("weight")).otherwise(F.lit(0.0)))
        # The level that this and all later sources reach if this one does not stop.
        .withColumn("_reach", F.when(used, left / weights))
        .withColumn("_final", F.max(F.when(F.col("_level") > F.col("_reach"), F.col("_reach"))).over(whole))
        .withColumn("target", F.coalesce(F.least("_cap", F.col("weight") * F.col("_final")), "_cap"))
        .drop("_cap", "_level", "_reach", "_final")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    budget: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 42,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How often the mix takes each document: whole copies, and words of one partial copy.

    Returns ``key``, ``size`` (words), ``source_size``, ``target`` (words of
    its source in the mix), ``copies``, ``part`` (leading words of one more
    copy) and ``taken`` = ``copies * size + part``.

    Every document is taken in as many whole passes as its source's target
    allows.  One more copy of documents in a seeded random order fills the
    rest; the last of them is cut, so the source meets its target to the word.
    The order is a hash of the key, and documents are summed by hash range
    first, so a source of any size is never sorted as a whole.  Documents
    without words are taken 0 times; a null source is a source of its own.
    Keys must be unique.
    """
    sized = stored(
        docs.select(
            F.col(key).alias("_key"),
            F.col(source).alias("_source"),
            word_count(text).alias("size"),
            F.xxhash64(F.lit(seed), F.col(key)).alias("_order"),
        ).withColumn("_slice", F.floor(F.col("_order") / F.lit(2.0**64 / SLICES)).cast("int")),
        "mix-sizes",
    )
    slices = sized.groupBy("_source", "_slice").agg(F.sum("size").alias("_slice_size"))
    sources = slices.groupBy("_source").agg(F.sum("_slice_size").alias("source_size"))
    words = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(F.lit(0))
    targets = (
        water_fill(cycled_weights(sources, "_source", weights), "_source", budget, max_epochs)
        .withColumn("copies", passes.cast("long"))
        .withColumn("_rest", words - F.col("copies") * F.col("source_size"))
    )
    earlier = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    s, t = slices.alias("s"), targets.alias("t")
    wanted = (
        s.withColumn("_before", F.coalesce(F.sum("_slice_size").over(earlier), F.lit(0)))
        .join(t, F.col("s._source").eqNullSafe(F.col("t._source")))
        .select(
            F.col("s._source").alias("_source"), "_slice", "source_size", "target", "copies",
            (F.col("_rest") - F.col("_before")).alias("_wanted"),
        )
    )
    inside = Window.partitionBy("d._source", "d._slice").orderBy("_order", "_key")
    used = F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("_wanted") - used))
    same = F.col("d._source").eqNullSafe(F.col("w._source")) & (F.col("d._slice") == F.col("w._slice"))
    return (
        sized.alias("d").join(wanted.alias("w"), same)
        .withColumn("part", part.cast("long"))
        .select(
            F.col("_key").alias(key), "size", "source_size", "target", "copies", "part",
            (F.col("copies") * F.col("size") + F.col("part")).alias("taken"),
        )
    )


def apply_mix(docs: DataFrame, mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with each row as often as ``mixed`` takes it, and none that it does not take.

    No text is cut: a partial copy becomes a whole one if it has half the
    words or more.  Rows that share a key are each taken as often as the one
    of them that ``mixed`` takes most.
    """
    times = F.col("copies") + F.when(2 * F.col("part") >= F.col("size"), 1).otherwise(0)
    wanted = mixed.where("size > 0").groupBy(F.col(key).alias("key")).agg(F.max(times).cast("int").alias("times"))
    wanted = wanted.where("times > 0")
    # The row is carried whole, so its column names cannot clash.
    rows = docs.select(F.col(key).alias("of"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    repeated = rows.join(wanted, F.col("of") == F.col("key"))
    return repeated.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document in a mix of 150% of the corpus, no document taken more than twice."""
    mixed = mix_sources(read_table(spark, tables, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "part")
