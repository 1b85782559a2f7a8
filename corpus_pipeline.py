"""From raw documents to a training file of token ids, in five stages.

Each stage takes ``(spark, docs, tables)`` and returns what it keeps; ``tables``
is the folder with the other tables.  ``run`` writes every stage's result to
the shared checkpoint folder and hands the stored rows to the next one.

Stages judge rows, not ids: a null ``doc_id`` is an id like any other, and rows
that share one are judged each by its own text.  Rows equal in all columns are
one document, of which the near-duplicate stage keeps one row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspace.llm.decontamination import find_test_items
from airspace.llm.near_duplicates import group_near_duplicates
from airspace.llm.quality_rules import judge_texts
from airspace.llm.source_mix import apply_mix, mix_sources
from airspace.llm.storage import stored
from airspace.llm.token_files import token_file_index
from airspace.plans.workspace import run_dir
from airspace.sources.tables import read_table


def with_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a key ``row`` that only rows equal in all columns share; it sorts by ``doc_id``.

    The key is never null, so joins on it keep rows without an id.
    """
    values = [part for c in docs.columns for part in (docs[c], docs[c].isNull())]
    digest = [F.xxhash64(F.lit(seed), *values).alias(f"d{seed}") for seed in (1, 2)]
    return docs.withColumn("row", F.struct("doc_id", *digest))


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    rows = with_rows(docs)
    judged = judge_texts(rows, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", key="row")
    return rows.join(judged.where("kept").select("row"), "row", "left_semi").drop("row")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, once."""
    rows = with_rows(docs)
    grouped = group_near_duplicates(rows, shingle=3, radius=3, key="row")
    firsts = stored(grouped.where("row = component").groupBy("row").count(), "group-firsts")
    single = rows.join(firsts.where("count = 1"), "row", "left_semi")
    repeated = rows.join(firsts.where("count > 1"), "row", "left_semi").dropDuplicates(["row"])
    return single.union(repeated).drop("row")


def drop_test_items(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark's test item."""
    rows = with_rows(docs)
    found = find_test_items(rows, read_table(spark, tables, "benchmark"), key="row").select("row")
    return rows.join(found, "row", "left_anti").drop("row")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or thin out documents until each source has its share of words."""
    rows = with_rows(docs)
    return apply_mix(rows, mix_sources(rows, key="row"), key="row").drop("row")


def write_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Write the token file and return its index of documents."""
    return token_file_index(docs, run_dir(spark, "corpus-tokens", tables))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_test_items),
    ("source mix", mix_to_weights),
    ("token file", write_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the stored documents; returns the index of the token file."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
