"""Training files of token ids, compressed in blocks, with an index of documents.

A token file is a folder of Parquet files.  Each row holds whole documents in
ascending key order: their keys and lengths, and their ids run together and
compressed by ``id_coder`` in blocks that can be checked and read alone.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airspace.llm import id_coder
from airspace.llm.encoders import encoder
from airspace.llm.storage import small
from airspace.plans.workspace import run_dir
from airspace.sources.tables import read_table

#: Ids gathered into a row before it is written; a longer document fills a row alone.
ROW_IDS = 4_000_000


def write_token_file(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending ``key`` order.

    A null or empty text is ``end_id`` alone.  Rows with equal keys are written
    one after the other.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"place long, n_ids long, keys array<{kind}>, lengths array<int>, blocks array<binary>, checksums array<long>"

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer)
        end = np.array([end_id], model.dtype).tobytes()
        keys, parts, size = [], [], 0
        # Partitions follow the order of keys, so their numbers and a counter order the rows.
        places = itertools.count(TaskContext.get().partitionId() << 32)

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), model.dtype)
            blocks, checksums = id_coder.encode(ids)
            lengths = [len(p) // model.dtype.itemsize for p in parts]
            values = [next(places), len(ids), keys, lengths, blocks, checksums]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, types, strict=True)],
                ["place", "n_ids", "keys", "lengths", "blocks", "checksums"],
            )

        for batch in batches:
            of_key = batch.schema.field("key").type
            types = [pa.int64(), pa.int64(), pa.list_(of_key), pa.list_(pa.int32()), pa.list_(pa.binary()), pa.list_(pa.int64())]
            for name, ids in zip(batch.column("key"), model.encode_column(batch.column("text")), strict=True):
                keys.append(name.as_py())
                parts.append(ids + end)
                size += len(parts[-1])
                if size >= ROW_IDS * model.dtype.itemsize:
                    yield row()
                    keys, parts, size = [], [], 0
        if keys:
            yield row()

    rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(packed, schema).write.parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: ``key``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it.  ``ids`` are 32-bit
    little-endian numbers.  A damaged block fails the read.
    """
    stored = spark.read.parquet(path)
    # One small row for every few million ids.
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.select("place", "n_ids").select(
        F.col("place").alias("at"), F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start")
    )
    kind = stored.schema["keys"].dataType.elementType.simpleString()

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, lengths, blocks, checksums = (
                    batch.column(c)[row] for c in ("keys", "lengths", "blocks", "checksums")
                )
                ids = id_coder.decode(blocks.as_py(), checksums.as_py(), batch.column("n_ids")[row].as_py())
                sizes = lengths.values.to_numpy().astype(np.int64)
                ends = np.cumsum(sizes)
                offsets = pa.py_buffer(np.append(0, ends * 4).astype("<i8"))
                packed = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, offsets, pa.py_buffer(ids)])
                for part in range(0, len(sizes), 1000):
                    cut = slice(part, part + 1000)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(sizes[cut]), batch.column("place")[row].as_py())),
                            keys.values[cut], pa.array((ends - sizes)[cut]), pa.array(sizes[cut]),
                            packed[cut].cast(pa.binary()),
                        ],
                        ["place", "key", "inside", "n_tokens", "ids"],
                    )

    docs = stored.mapInArrow(unpacked, f"place long, key {kind}, inside long, n_tokens long, ids binary")
    return docs.join(small(starts), F.col("place") == F.col("at")).select(
        "key", (F.col("start") + F.col("inside")).alias("start"), "n_tokens", "ids"
    )


def token_file_index(docs: DataFrame, path: str, tokenizers: str | None = None) -> DataFrame:
    """Write ``docs`` to a token file at ``path`` and index it from what the file holds.

    Returns ``doc_id``, ``start``, ``n_tokens`` (with the end id) and
    ``ids_crc32``, so a loader can seek to a document and check it.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    write_token_file(docs, path, f"{folder}/word_bpe_49k.json", end_id=2)
    found = read_token_file(docs.sparkSession, path)
    return found.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_file(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document into a new token file and return its index."""
    return token_file_index(read_table(spark, tables, "documents"), run_dir(spark, "token-file", tables))
