"""Draw the documents whose words look most like those of a target text collection.

Words (or runs of words) are counted in hash buckets, over the corpus and over
the target texts.  A bucket that the target uses more than the corpus raises a
document's weight.  Documents are then drawn by weight plus seeded noise, which
is a random draw without replacement in proportion to the weights.

The draw needs exact ranks among all documents.  They come from a parallel sort
by regular sampling: each task sorts its own documents, every so many of each
sorted run are gathered to choose splitters, the segments between splitters are
exchanged and sorted, and counts of the segments before give each its first rank.
"""

from __future__ import annotations

import bisect
import hashlib
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airspace.llm.storage import stored
from airspace.sources.tables import read_table

#: Digits, letters and everything beyond ASCII; A-Z is put in lower case first.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: The sort has ``SEGMENTS`` segments and one more for every ``SEGMENT_ROWS`` documents, chosen by ``SAMPLES`` samples each.
SEGMENTS, SEGMENT_ROWS, SAMPLES = 32, 500_000, 32


class Buckets(dict):
    """The bucket of each feature, remembered for short ones until there are too many."""

    def __init__(self, count: int, max_words: int):
        super().__init__()
        self.count, self.max_words = count, max_words

    def __missing__(self, feature: str) -> int:
        bucket = zlib.crc32(feature.encode("utf-8", "surrogatepass")) % self.count
        if len(feature) <= 64:
            self[feature] = bucket
        return bucket

    def of(self, text: str | None) -> tuple[int, np.ndarray]:
        """The number of words of ``text``, and the bucket of each of its features."""
        if len(self) > 300_000:
            self.clear()
        words = _WORD.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")) if text else []
        found = [self[w] for w in words]
        for n in range(2, self.max_words + 1):
            found += [self[" ".join(words[i : i + n])] for i in range(len(words) - n + 1)]
        return len(words), np.array(found, np.int64)


def bucket_counts(texts: DataFrame, buckets: int, max_words: int, text: str = "text") -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, total = Buckets(buckets, max_words), np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(table.of(value.as_py())[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select(F.col(text)).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in rows.collect():  # one row per bucket at most
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket: a thousand times the log of how much more the target uses it, rounded down."""
    size, all_s, all_t = float(len(corpus)), float(corpus.sum()), float(target.sum())
    odds = ((target + 1.0) * (all_s + size)) / ((corpus + 1.0) * (all_t + size))
    return np.array([math.floor(1000 * math.log(x)) for x in odds.tolist()], np.int64)


def noise(seed: int, key: object) -> int:
    """Gumbel noise in thousandths, the same in every run for one seed and key."""
    h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def score_documents(
    docs: DataFrame, target: DataFrame, max_words: int = 1, buckets: int = 10_000, seed: int = 2024,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_words``, ``n_features``, ``weight`` and ``score``.

    Features are all runs of 1 to ``max_words`` words.  The weight is the mean
    gain of a document's features, rounded down; 0 without features.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, max_words, text), bucket_counts(target, buckets, max_words, text))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Buckets(buckets, max_words)
        for batch in batches:
            found = []
            for k, value in zip(batch.column("key").to_pylist(), batch.column("text"), strict=True):
                n_words, at = table.of(value.as_py())
                weight = int(gains[at].sum()) // len(at) if len(at) else 0
                found.append((n_words, len(at), weight, weight + noise(seed, k)))
            numbers = np.array(found, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([batch.column("key"), *map(pa.array, numbers.T)], ["key", "n_words", "n_features", "weight", "score"])

    kind = rows.schema["key"].dataType.simpleString()
    scored = rows.mapInArrow(score, f"key {kind}, n_words long, n_features long, weight long, score long")
    return scored.withColumnRenamed("key", key)


def _sort_key(score, key, row) -> tuple:
    """Highest score first, then the smallest key, one that is null last, then the place in storage."""
    return -score, key is None, 0 if key is None else key, row


def rank_highest(scored: DataFrame, share: tuple[int, int], eligible: str, key: str = "doc_id") -> DataFrame:
    """``scored`` with the exact ``rank``, from 1, of the ``share`` of eligible rows with the highest ``score``.

    ``share`` is a fraction as (numerator, denominator), rounded down to whole
    rows; ``eligible`` is an SQL condition.  Ties go to the smaller ``key``.
    All other rows have a null rank.
    """
    columns = [c for c in scored.columns if c != "rank"]
    fits = F.coalesce(F.expr(eligible), F.lit(False))
    order = [F.desc("score"), F.asc_nulls_last(key)]
    # Each file is one sorted run.  A row's number in storage tells it from equal ones and from its neighbours' run.
    runs = stored(
        scored.select(*columns, fits.alias("_fits")).sortWithinPartitions(F.desc("_fits"), *order)
        .withColumn("_row", F.monotonically_increasing_id()),
        "sorted-runs",
    )
    taking = runs.where("_fits")
    total = taking.count()
    drawn = total * share[0] // share[1]
    step = max(1, total // ((SEGMENTS + total // SEGMENT_ROWS) * SAMPLES))
    # Runs start counting at different places, so that short ones are heard too.
    run, place = F.shiftright("_row", 33), F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    picked = taking.where(F.pmod(place + F.xxhash64(run), F.lit(step)) == 0).select("score", key, "_row").collect()
    splitters = sorted(_sort_key(*row) for row in picked)[SAMPLES::SAMPLES]

    @F.arrow_udf("int")
    def segment_of(score: pa.Array, keys: pa.Array, row: pa.Array) -> pa.Array:
        rows = zip(score.to_pylist(), keys.to_pylist(), row.to_pylist(), strict=True)
        return pa.array([bisect.bisect_right(splitters, _sort_key(*r)) for r in rows], pa.int32())

    dealt = taking.withColumn("_segment", segment_of("score", key, "_row"))
    before, at = {}, 0
    for segment, n in sorted(dealt.groupBy("_segment").count().collect()):
        before[segment], at = at, at + n
    # Segments that start beyond the last drawn row need no exchange.
    reached = [(segment, n) for segment, n in before.items() if n < drawn]
    last = max(reached, default=(-1, 0))[0]
    starts = F.broadcast(scored.sparkSession.createDataFrame(reached, "_of int, _before long"))
    in_segment = F.row_number().over(Window.partitionBy("_segment").orderBy(*order, "_row"))
    rank = F.col("_before") + in_segment
    ranked = dealt.where(F.col("_segment") <= last).join(starts, F.col("_segment") == F.col("_of")).withColumn("rank", rank)
    rest = dealt.where(F.col("_segment") > last).drop("_segment").union(runs.where("not _fits"))
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank")).union(
        rest.select(*columns, F.lit(None).cast("long").alias("rank"))
    )


def document_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Weight and score of every document against the benchmark's texts, and the rank of the tenth that is drawn."""
    scored = score_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    ranked = rank_highest(scored, share=(10, 100), eligible="n_words >= 20")
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
