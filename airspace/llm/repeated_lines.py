"""Remove lines that many documents share: menus, notices and other boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airspace.sources.tables import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLANK = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What makes two lines the same: ASCII case and white space at both ends do not count."""
    return F.translate(F.btrim(line, F.lit(_BLANK)), _UPPER, _LOWER)


def split_lines(text: str) -> Column:
    """The lines of a text column; a null or empty text is one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def text_hash(text: str) -> Column:
    """Tells documents with the same key apart."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def keep_bitmaps(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The lines to keep in each document that loses any, as a compressed bitmap.

    A line goes, from every document and wherever it stands, if its key has
    ``min_chars`` code points or more and occurs in ``min_docs`` documents or
    more.  ``keep`` lists 64-line words as (``word``, ``bits``); bit ``b`` of
    ``word`` is line ``64 * word + b``.  Words that keep every line are left
    out, and so are documents that keep every line.

    Line hashes are range-partitioned together with the document, so the
    copies of one very common line spread over many tasks, and sorted by
    document and position.  Each partition counts the first occurrence in each
    document before the counts of a line meet.

    A document is known by its key, which may be null, and by ``text_hash``, so
    different texts under one key stay apart.  Repeated rows count one by one.
    """
    lines = (
        docs.select(F.col(key).alias("doc"), text_hash(text).alias("text_hash"), F.posexplode(split_lines(text)).alias("pos", "line"))
        .select("doc", "text_hash", "pos", line_key(F.col("line")).alias("k"))
        .where(F.char_length("k") >= min_chars)
        # Two 64-bit hashes: one alone would confuse lines in a very large corpus.
        .select("doc", "text_hash", "pos", F.xxhash64("k").alias("h1"), F.xxhash64(F.lit(1), "k").alias("h2"))
    )
    # Repeated rows tie for the first place, so each of them counts.
    in_doc = Window.partitionBy("h1", "h2", "doc", "text_hash").orderBy("pos")
    ranged = lines.repartitionByRange("h1", "h2", "doc", "text_hash").withColumn("nth", F.rank().over(in_doc))
    common = ranged.where("nth = 1").groupBy("h1", "h2").count().where(F.col("count") >= min_docs)
    return (
        ranged.join(common, ["h1", "h2"])
        .groupBy("doc", "text_hash", F.expr("pos div 64").alias("word"))
        .agg(F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, pos % 64)"))).alias("bits"))
        .groupBy(F.col("doc").alias(key), "text_hash")
        .agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("keep"))
    )


def dropped_lines(keep: str) -> Column:
    """The line numbers that a ``keep_bitmaps`` bitmap drops; none for a null bitmap."""
    numbers = F.expr(
        f"flatten(transform({keep}, w -> transform("
        "filter(sequence(0, 63), b -> (shiftright(w.bits, b) & 1) = 0), b -> int(w.word * 64 + b))))"
    )
    return F.coalesce(numbers, F.array().cast("array<int>"))


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` without the lines that ``keep_bitmaps`` drops.

    Returns ``key``, ``text`` with the other lines joined by a line feed, and
    the counts ``n_lines`` (before) and ``n_dropped``.  A null text counts as
    one empty line and stays, as an empty text.
    """
    keep = keep_bitmaps(docs, min_docs, min_chars, key, text).select(F.col(key).alias("_doc"), F.col("text_hash").alias("_of"), "keep")
    gone = F.col("_gone")
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), gone), lambda i: F.get("_lines", i)
    )
    return (
        docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
        .withColumn("_hash", text_hash("_text"))
        .join(keep, F.col("_key").eqNullSafe(F.col("_doc")) & (F.col("_hash") == F.col("_of")), "left")
        .select("_key", "_text", split_lines("_text").alias("_lines"), dropped_lines("keep").alias("_gone"))
        .select(
            F.col("_key").alias(key),
            F.when(F.size(gone) == 0, F.col("_text")).otherwise(F.array_join(kept, "\n")).alias(text),
            F.size("_lines").cast("long").alias("n_lines"),
            F.size(gone).cast("long").alias("n_dropped"),
        )
    )


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Line counts of every document and the digest of its text without lines found in ten documents."""
    cleaned = drop_repeated_lines(read_table(spark, tables, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
