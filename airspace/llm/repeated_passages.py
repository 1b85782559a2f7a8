"""Remove passages that already occur in an earlier document.

A passage is a window of consecutive words.  To find windows that repeat in a
corpus without shuffling all of them, windows of half the length are tried
first, and only those that repeat are extended to the whole length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspace.llm.storage import stored
from airspace.llm.words import words_of
from airspace.sources.tables import read_table

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(words: list[bytes], length: int) -> np.ndarray:
    """A 64-bit hash of every window of ``length`` words, in order."""
    count = max(0, len(words) - length + 1)
    single = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    mixed = np.zeros(count, np.uint64)
    for step in range(length if count else 0):
        mixed *= _FACTOR
        mixed += single[step : step + count]
    mixed ^= mixed >> np.uint64(32)
    return mixed * _FACTOR


def seeds(words: list[bytes], length: int) -> np.ndarray:
    """For every window of ``length`` words: the least hash of a half-length window in it.

    Equal windows have equal seeds, and neighbouring windows mostly share one,
    so a text has far fewer distinct seeds than words.
    """
    half = (length + 1) // 2
    inside = window_hashes(words, half)
    if len(words) < length:
        return inside[:0]
    return np.lib.stride_tricks.sliding_window_view(inside, length - half + 1).min(axis=1)


def _seed_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(seeds(words_of(t.as_py()), length)) for t in batch.column("text")]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            hashes = np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), batch.column("id").take(pa.array(rows))], ["h", "key"])

    return run


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose ``h`` equals a neighbour's; those at the edge of a batch pass as well."""
    for batch in batches:
        h = batch.column("h").to_numpy()
        same = h[1:] == h[:-1]
        yield batch.filter(pa.array(np.append(same, True) | np.append(True, same)))


def _window_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words = words_of(batch.column("text")[row].as_py())
                wanted = batch.column("seeds")[row].values.to_numpy().view(np.uint64)
                start = np.flatnonzero(np.isin(seeds(words, length), wanted))
                hashes = window_hashes(words, length)[start].view(np.int64)
                key = batch.column("key").take(pa.array(np.full(len(start), row)))
                yield pa.RecordBatch.from_arrays([pa.array(hashes), key, pa.array(start.astype(np.int32))], ["h", "key", "pos"])

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, removed = [], [], []
            for text, copy, starts in zip(*(batch.column(c) for c in ("text", "copy", "starts")), strict=True):
                words = words_of(text.as_py())
                edges = np.zeros(len(words) + 1, np.int32)
                if copy.as_py() and len(words) >= length:
                    edges[0] = 1
                elif starts.is_valid:
                    at = starts.values.to_numpy()
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + length, -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g] if gone.any() else words
                texts.append(b" ".join(kept).decode("utf-8", "surrogatepass"))
                totals.append(len(words))
                removed.append(len(words) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                ["key", "text", "n_words", "n_removed"],
            )

    return run


def remove_repeated_passages(
    docs: DataFrame, length: int = 13, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` without words covered by a ``length``-word window that an earlier document has.

    Earlier means a smaller ``key``, a null one coming last; among different
    texts under one key, one of them counts as earlier.  Rows equal in key and
    text are one document and treated alike.  Windows are judged on the texts
    as given.  Returns ``key``, ``text`` (the kept words joined by one space),
    ``n_words`` and ``n_removed``, for every row.  Texts shorter than a window
    lose nothing; a null text has no words.

    Whole copies are found first by a digest, so only the first copy of a text
    goes through the search.  Its half-length seeds are range-partitioned with
    their document, so a passage in very many documents spreads over tasks.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(whole).alias("digest"), whole.alias("text"))
    # One number for each document, by which all joins below are dealt.
    rows = rows.withColumn("id", F.xxhash64("key", "digest"))
    place = F.struct(F.col("key").isNull().alias("none"), "key", "digest")
    kind = rows.select(place.alias("at")).schema["at"].dataType.simpleString()
    digests = rows.select("key", "digest", F.xxhash64(F.lit(1), "text").alias("digest2"))
    firsts = digests.groupBy("digest", "digest2").agg(F.min("key").alias("least")).select(F.xxhash64("least", "digest").alias("first"))
    # With all columns, so that the texts are shuffled once for this and the next search.
    originals = rows.join(firsts, F.col("id") == F.col("first")).select(*rows.columns)

    found = originals.mapInArrow(_seed_rows(length), "h long, key long")
    again = found.repartitionByRange("h", "key").sortWithinPartitions("h", "key").mapInArrow(_repeated, found.schema)
    hopeful = again.groupBy(F.col("key").alias("doc")).agg(F.collect_list("h").alias("seeds"))
    windows = stored(
        rows.join(hopeful, F.col("id") == F.col("doc")).select(place.alias("key"), "text", "seeds")
        .mapInArrow(_window_rows(length), f"h long, key {kind}, pos int"),
        "repeated-windows",
    )
    earliest = windows.groupBy("h").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least < most")
    starts = (
        windows.join(earliest, "h").where("key > least")
        .groupBy(F.xxhash64("key.key", "key.digest").alias("doc"), F.col("key.digest").alias("of")).agg(F.collect_list("pos").alias("starts"))
    )
    # The digest is compared as well, in a form that leaves the join dealt by the number alone.
    same = (F.col("id") == F.col("doc")) & (F.col("digest").bitwiseXOR(F.col("of")) == 0)
    cut = (
        rows.join(firsts, F.col("id") == F.col("first"), "left").join(starts, same, "left")
        .select("key", "text", F.col("first").isNull().alias("copy"), "starts")
        .mapInArrow(_cut(length), f"key {rows.schema['key'].dataType.simpleString()}, text string, n_words long, n_removed long")
    )
    return cut.select(F.col("key").alias(key), F.col("text").alias(text), "n_words", "n_removed")


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts of every document and the digest of what is left without earlier 13-word passages."""
    cut = remove_repeated_passages(read_table(spark, tables, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
