"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airspace.llm.components import connected_components
from airspace.llm.storage import stored
from airspace.llm.words import words_of
from airspace.sources.tables import read_table

#: Shingles hashed together; bounds the memory for very long texts.
RUN = 1 << 15
#: Fingerprints in a tile, and compared with it at a time.
TILE, STRIP = 4096, 256
#: Fingerprints are cut into at least this many parts, so a part has at most 65,536 values.
PARTS = 4


def simhash(words: list[bytes], shingle: int) -> int:
    """Bits set in over half of the shingles' XXH64 hashes (seed 42); 0 without words.

    Repeated shingles count each time.  A text shorter than a shingle is one
    shingle.
    """
    if not words:
        return 0
    spans = zip(*[itertools.islice(words, i, None) for i in range(min(shingle, len(words)))])
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, spans), itertools.repeat(42))
    ones, total = np.zeros(64, np.int64), 0
    while (run := np.fromiter(itertools.islice(hashes, RUN), np.uint64)).size:
        bits = np.unpackbits(run.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += run.size
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and SimHash ``fp`` (64 bits as a long) of every row; ASCII case does not count."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter(
                (simhash([w.lower() for w in words_of(t.as_py())], shingle) for t in batch.column("text")),
                np.uint64, batch.num_rows,
            )
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found.view(np.int64))], ["key", "fp"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"key {kind}, fp long").withColumnRenamed("key", key)


def _parts(fp: Column, count: int) -> Column:
    """A fingerprint's bits in ``count`` parts, each as one number that also tells which part it is."""
    cuts = [64 * i // count for i in range(count + 1)]
    return F.array(*[
        F.shiftrightunsigned(fp, start).bitwiseAND(F.lit((1 << (end - start)) - 1)) * count + i
        for i, (start, end) in enumerate(itertools.pairwise(cuts))
    ])


class _Tile:
    """The fingerprints of one tile, with the groups found among them so far."""

    def __init__(self, radius: int):
        self.radius = radius
        self.members = np.empty(0, np.int64)
        self.group = np.empty(0, np.int64)

    def _links(self, found: np.ndarray) -> list[tuple[int, int]]:
        """Links between ``found`` and the members, without those that other links imply."""
        apart = np.bitwise_count((found[:, None] ^ self.members[None, :]).view(np.uint64))
        row, member = np.nonzero(apart <= self.radius)
        links = []
        if row.size:
            pairs = np.unique(np.stack([row, self.group[member]]), axis=1).T.tolist()
            joined: dict[int, int] = {}

            def root(g: int) -> int:
                while g in joined:
                    g = joined[g]
                return g

            seen: dict[int, int] = {}
            for r, g in pairs:
                # A group is named after the place of one of its members.
                top = root(g)
                if r not in seen:
                    links.append((int(found[r]), int(self.members[g])))
                    seen[r] = top
                elif (other := root(seen[r])) != top:
                    links.append((int(found[r]), int(self.members[g])))
                    joined[top] = other
            if joined:
                names, place = np.unique(self.group, return_inverse=True)
                self.group = np.array([root(g) for g in names.tolist()])[place]
        return links

    def add(self, found: np.ndarray) -> Iterator[tuple[int, int]]:
        """Take ``found`` into the tile and give its links within the tile."""
        for strip in np.array_split(found, -(-len(found) // STRIP)):
            start = len(self.members)
            self.members = np.concatenate([self.members, strip])
            self.group = np.concatenate([self.group, np.arange(start, len(self.members))])
            yield from (x for x in self._links(strip) if x[0] != x[1])

    def visit(self, found: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links of ``found``, which belongs to another tile, with this one."""
        for strip in np.array_split(found, -(-len(found) // STRIP)):
            yield from self._links(strip)


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fp`` at most ``radius`` bits apart.

    Cut into more parts than the radius has bits, two such fingerprints share a
    part.  So only fingerprints with an equal part meet, about 1 in 16,000 of
    random pairs for a radius of 3.  A group too large for one tile is dealt into
    tiles by population count, and a tile is compared only with tiles whose
    counts are within the radius.  Within a tile every pair is compared exactly,
    but a link is given only if others do not already connect the two, so a
    dense group of n fingerprints gives about n links.
    """
    count = max(PARTS, radius + 1)
    split = prints.select("fp", F.explode(_parts(F.col("fp"), count)).alias("part"))
    # At most 65,536 values for each part, whatever the input, so this table can always be broadcast.
    groups = split.groupBy("part").count().where("count > 1")
    groups = F.broadcast(groups.select("part", F.ceil(F.col("count") / TILE).cast("int").alias("tiles")))
    ones = F.when(F.col("tiles") > 1, F.bit_count("fp")).otherwise(0)
    later = F.when(F.col("tiles") > 1, F.sequence(F.lit(0), F.lit(radius))).otherwise(F.array(F.lit(0)))
    own = F.pmod(F.xxhash64("fp"), F.col("tiles")).cast("int")
    sent = (
        split.join(groups, "part")
        .select("fp", "part", "tiles", ones.alias("ones"), F.explode(later).alias("step"))
        .withColumn("own", F.when(F.col("step") == 0, own).otherwise(F.lit(-1)))
        .withColumn("at", F.col("part") * 128 + F.col("ones") + F.col("step"))
        # To every tile of a later population count; in its own, to its tile and those after it.
        .select("at", "own", F.explode(F.sequence(F.greatest("own", F.lit(0)), F.col("tiles") - 1)).alias("tile"), "fp")
        .select("at", "tile", (F.col("tile") != F.col("own")).alias("visits"), "fp")
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, tile = None, None
        for batch in batches:
            at, no, visits, fp = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            cut = np.flatnonzero((np.diff(at) != 0) | (np.diff(no) != 0) | (np.diff(visits.astype(np.int8)) != 0)) + 1
            links: list[tuple[int, int]] = []
            for start, end in itertools.pairwise([0, *cut.tolist(), len(at)]):
                if start == end:
                    continue
                if (here := (at[start], no[start])) != place:
                    place, tile = here, _Tile(radius)
                if not visits[start]:
                    links += tile.add(fp[start:end])
                elif len(tile.members):
                    links += tile.visit(fp[start:end])
            if links:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*links, strict=True))), ["a", "b"])

    dealt = sent.repartition("at", "tile").sortWithinPartitions("at", "tile", "visits")
    return dealt.mapInArrow(compared, "a long, b long")


def group_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``fp`` and ``component``: the smallest key that links of near fingerprints reach.

    Fingerprints link at ``radius`` or fewer differing bits.  Exact copies
    share a fingerprint and are compared once.  Texts without words all have
    fingerprint 0 and link like any other.
    """
    prints = stored(fingerprints(docs, shingle, key, text), "fingerprints")
    firsts = prints.groupBy("fp").agg(F.min(key).alias("first"))
    linked = connected_components(close_links(firsts, radius))
    rooted = firsts.join(linked, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return prints.join(rooted.join(names, "root").select("fp", "component"), "fp").select(key, "fp", "component")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint and the group of near-identical documents it belongs to."""
    grouped = group_near_duplicates(read_table(spark, tables, "documents"))
    return grouped.select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id")
    )
