"""Write documents into shards of nearly equal bytes, by a histogram sort.

Documents are ordered by a digest of their text, then of their key, so equal
texts lie side by side.  Where one shard ends and the next begins is found
without sorting: the bytes below many candidate boundaries are counted exactly,
in all partitions at once, and the search goes on between the two candidates
around each wanted position until one is close enough.  Only then do the
documents move, once, each to its place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airspace.llm.storage import stored
from airspace.plans.workspace import run_dir
from airspace.sources.tables import read_table

#: Bytes of text that one task sorts and writes, about; a large shard has several parts.
PART_BYTES = 256 << 20
#: How far a boundary may be off, as a share of a part.
TOLERANCE = 0.001
#: Candidate boundaries tried at once for each boundary that is still open.
PROBES = 64

_DIGITS = 48
_LAST = (1 << 4 * _DIGITS) - 1
_GROUP = 1 << 128


def text_bytes(text: str | Column) -> Column:
    """The UTF-8 bytes of a text and one for its end; a null text has none."""
    return (F.octet_length(F.coalesce(text, F.lit(""))) + 1).cast("long")


def _sort_key(key: str, text: str) -> Column:
    """48 hexadecimal digits: digests of the text, of the key and of the row's place, which tells repeated rows apart."""
    parts = (F.coalesce(F.col(text), F.lit("")), F.col(key), F.monotonically_increasing_id())
    return F.concat(*[F.lpad(F.hex(F.xxhash64(p)), 16, "0") for p in parts])


def _encoded(keys: list[int]) -> np.ndarray:
    return np.array([f"{k:0{_DIGITS}X}" for k in keys], f"S{_DIGITS}")


def _places(probes: np.ndarray, keys: pa.Array) -> np.ndarray:
    """How many of the sorted ``probes`` each key reaches."""
    return np.searchsorted(probes, keys.to_numpy(zero_copy_only=False).astype(f"S{_DIGITS}"), side="right")


def _histogram(sizes: DataFrame, probes: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Per interval between ``probes`` that has documents: its number, bytes, and least and greatest sort key."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = pa.array(_places(probes, batch.column("sort_key")))
                table = pa.table({"at": at, "size": batch.column("size"), "k": batch.column("sort_key")})
                found = table.group_by("at").aggregate([("size", "sum"), ("k", "min"), ("k", "max")])
                yield from found.select(["at", "size_sum", "k_min", "k_max"]).rename_columns(["at", "size", "low", "high"]).to_batches()

    counted = sizes.mapInArrow(count, "at long, size long, low string, high string")
    rows = counted.groupBy("at").agg(F.sum("size"), F.min("low"), F.max("high")).collect()  # one row per interval at most
    return sorted((at, size, int(low, 16), int(high, 16)) for at, size, low, high in rows)


@dataclass
class _Open:
    """A boundary still searched for: all documents that matter have sort keys from ``low`` to ``high``."""

    target: float
    low: int = 0
    high: int = _LAST

    def probes(self) -> set[int]:
        """Both ends and evenly spaced candidates, which lie between different texts as long as there are several."""
        unit = _GROUP if self.low // _GROUP < self.high // _GROUP else 1
        first, last = self.low // unit + 1, self.high // unit
        steps = min(PROBES, last - first + 1)
        inside = {(first + (last - first) * i // max(1, steps - 1)) * unit for i in range(steps)}
        return inside | {self.low, min(self.high + 1, _LAST)}


def find_boundaries(sizes: DataFrame, parts: int, tolerance: float = TOLERANCE) -> list[int]:
    """The ``parts - 1`` sort keys that cut the documents of ``sizes`` into parts of nearly equal bytes.

    ``sizes`` has a ``sort_key`` and a ``size`` per document.  A boundary is
    off by at most ``tolerance`` of a part, or by half a document where one is
    larger than that.  It falls between copies of one text only if the texts
    on either side would leave it further off.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    allowed = tolerance * total / parts
    found = [0] * (parts - 1)
    waiting = {i: _Open(total * (i + 1) / parts) for i in range(parts - 1)} if total else {}
    while waiting:
        probes = sorted(set().union(*(w.probes() for w in waiting.values())))
        # Bytes below each edge, and the documents just above it.
        bins, edges, below = _histogram(sizes, _encoded(probes)), [], 0
        for at, size, low, high in bins:
            edges.append((below, low, high, size))
            below += size
        starts = np.array([e[0] for e in edges], float)
        for i, wanted in list(waiting.items()):
            below, low, high, size = edges[int(np.searchsorted(starts, wanted.target, side="right")) - 1]
            before, after = wanted.target - below, below + size - wanted.target
            if min(before, after) <= allowed or low == high:
                found[i] = low if before <= after else min(high + 1, _LAST)
                del waiting[i]
            else:
                wanted.low, wanted.high = low, high
    return found


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id", text: str = "text") -> None:
    """Write ``docs`` to ``path`` as ``shards`` folders of nearly equal bytes of text.

    Every column is kept, inside ``doc``, so names cannot clash.  Null texts
    and keys are values like any other, and repeated rows are all written.  A
    new ``path`` is expected.  The order depends on texts and keys alone, save
    among rows that share both.
    """
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), _sort_key(key, text).alias("sort_key"), text_bytes(text).alias("size"))
    sizes = stored(keyed.select("sort_key", "size"), "shard-sizes")
    per_shard = 1 + (sizes.agg(F.sum("size")).first()[0] or 0) // (shards * PART_BYTES)
    parts = shards * per_shard
    boundaries = _encoded(find_boundaries(sizes, parts))

    @F.arrow_udf("int")
    def part_of(keys: pa.Array) -> pa.Array:
        return pa.array(_places(boundaries, keys), pa.int32())

    (
        keyed.select("doc", "sort_key", part_of("sort_key").alias("part"))
        .repartitionById(parts, "part").sortWithinPartitions("part", "sort_key")
        .select("doc", "part", F.monotonically_increasing_id().alias("place"), F.floor(F.col("part") / per_shard).cast("int").alias("shard"))
        .write.partitionBy("shard").parquet(path)
    )


def read_shards(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What ``write_shards`` wrote: ``doc``, its ``shard`` and its ``slot`` there, from 0 without gaps.

    ``schema`` gives the columns of ``doc`` to read.
    """
    rows = spark.read.schema(f"doc struct<{schema}>, part int, place long, shard int").parquet(path)
    parts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(F.col("part").alias("of"), (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    # One row for each part of PART_BYTES.
    joined = rows.join(F.broadcast(starts), F.col("part") == F.col("of"))
    return joined.select("doc", "shard", (F.col("place") + F.col("shift")).alias("slot"))


def document_shards(spark: SparkSession, tables: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document, with size and checksum of its text, read from the written shards."""
    path = run_dir(spark, "document-shards", tables)
    write_shards(read_table(spark, tables, "documents"), path, shards)
    text = F.col("doc.text")
    return read_shards(spark, path, "doc_id: long, text: string").select(
        "doc.doc_id", text_bytes(text).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
