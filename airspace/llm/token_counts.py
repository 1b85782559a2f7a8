"""Token counts of whole texts, for budgeting a training run."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspace.llm.encoders import encoder
from airspace.sources.tables import read_table


def count_tokens(
    docs: DataFrame, tokenizer: str, limit: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row of ``docs``: its key, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Rows are encoded in batches of about equal bytes, and a long text in pieces
    cut at safe boundaries; only the lengths leave the Python worker.  A null
    or empty text has 0 bytes and 0 tokens.  ``over_limit`` is true above
    ``limit`` tokens.  Repeated rows are counted each on their own.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer)
        width = model.dtype.itemsize
        for batch in batches:
            texts = batch.column("text")
            sizes = [len(t.as_buffer()) if t.is_valid else 0 for t in texts]
            tokens = [len(ids) // width for ids in model.encode_column(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())],
                ["key", "n_bytes", "n_tokens"],
            )

    schema = f"key {rows.schema['key'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return rows.mapInArrow(lengths, schema).select(
        F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(
    spark: SparkSession, tables: str, tokenizers: str | None = None, limit: int = 4096
) -> DataFrame:
    """Bytes and tokens of every document, and whether it overflows a 4,096-token context."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, tables, "documents"), f"{folder}/piece_bpe_32k.model", limit)
