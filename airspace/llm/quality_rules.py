"""Quality rules: repetition within a text, and how well a public tokenizer fits it.

A vocabulary learnt from ordinary text needs more tokens for shouting, symbol
noise or mangled encodings, falls back to bytes for characters it does not
know, and repeats tokens where a text is a list or boilerplate.  What is
ordinary differs by language, so each language has its own bands.  Those of a
language with few texts lean on the bands of its script.
"""

from __future__ import annotations

import functools
import os
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airspace.llm.encoders import encoder
from airspace.llm.repeated_passages import window_hashes
from airspace.llm.storage import small, stored
from airspace.llm.words import words_of
from airspace.sources.tables import read_table

_BLANKS = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as repeated.
REPEAT = 8
#: Tokens whose entropy is taken together; whole texts would differ by length alone.
SPAN = 64

#: Per measure: the narrowest interquartile range to assume in a language and in
#: a script, whose languages differ, and how many such ranges a text may lie
#: below and above the median.
BANDS = {
    "chars_per_token": (0.05, 0.3, 8.0, 8.0),
    "byte_share": (0.01, 0.01, float("inf"), 20.0),
    "token_entropy": (0.06, 0.06, 4.0, 8.0),
}
#: Texts of a language that weigh as much as its script.
WEIGHT = 30


def repeated_words(words: list[bytes]) -> int:
    """Words in windows of ``REPEAT`` words that occur twice or more in the text, the first included."""
    _, which, count = np.unique(window_hashes(words, REPEAT), return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(count[which] > 1)
    edges[starts] += 1
    edges[starts + REPEAT] -= 1
    return int((np.cumsum(edges) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
    return len(lines) - len(set(lines))


def token_entropy(ids: np.ndarray) -> float | None:
    """Mean entropy in bits over spans of ``SPAN`` ids; the last one reaches back to be full.

    A shorter text is one span, and loses as many bits to repeats as it would in a full one.
    """
    if not len(ids):
        return None
    span = min(SPAN, len(ids))
    full = len(ids) // span * span
    rows = ids[:full].reshape(-1, span)
    if full < len(ids):
        rows = np.concatenate([rows, ids[None, -span:]])
    rows = np.sort(rows, axis=1)
    new = np.ones(rows.shape, bool)
    new[:, 1:] = rows[:, 1:] != rows[:, :-1]
    counts = np.diff(np.append(np.flatnonzero(new), rows.size))
    return float(np.log2(SPAN) - (counts * np.log2(counts)).sum() / rows.size)


_ASCII = re.compile(r"[\x00-\x7f]+")
_NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


@functools.cache
def _script_of(letter: str) -> str | None:
    """The first word of a letter's Unicode name, such as LATIN or CJK; None for other characters."""
    return unicodedata.name(letter, "").partition(" ")[0] or None if letter.isalpha() else None


def main_script(text: str) -> str | None:
    """The script of most letters of a text; None without letters."""
    latin = len(text.encode("ascii", "ignore").translate(None, _NO_LETTERS))
    found = Counter({"LATIN": latin} if latin else {})
    for letter, count in Counter(_ASCII.sub("", text)).items():
        if script := _script_of(letter):
            found[script] += count
    return min(found, key=lambda script: (-found[script], script), default=None)


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure_texts(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", lang: str = "lang"
) -> DataFrame:
    """``key``, ``lang``, ``script``, counts of words, symbols and repeats, and the measures of ``BANDS``.

    ``tokenizer`` is a sentencepiece file with byte fallback.  A null or empty
    text has counts of 0 and null measures.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("key", "lang")}

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer)
        in_bytes = model.byte_pieces()
        for batch in batches:
            found = []
            for value, packed in zip(batch.column("text"), model.encode_column(batch.column("text")), strict=True):
                plain = value.as_py() or ""
                words, ids = words_of(plain), np.frombuffer(packed, model.dtype)
                chars = len(plain) - sum(map(plain.count, _BLANKS))
                found.append((
                    len(words), chars, sum(map(plain.count, _SYMBOLS)), repeated_lines(plain), repeated_words(words),
                    chars / len(ids) if len(ids) else None,
                    float(in_bytes[ids].mean()) if len(ids) else None,
                    token_entropy(ids), main_script(plain),
                ))
            columns = list(zip(*found, strict=True)) or [()] * 9
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("lang"), *[pa.array(c, pa.int64()) for c in columns[:5]],
                 *[pa.array(c, pa.float64()) for c in columns[5:8]], pa.array(columns[8], pa.string())],
                ["key", "lang", *_COUNTS, *BANDS, "script"],
            )

    counts, measures = (", ".join(f"{c} {t}" for c in names) for names, t in ((_COUNTS, "long"), (BANDS, "double")))
    return rows.mapInArrow(measured, f"key {kinds['key']}, lang {kinds['lang']}, {counts}, {measures}, script string")


def _bands(texts: DataFrame, group: str, level: int, *others: Column) -> DataFrame:
    """Per ``group``: its number of ``texts``, ``others``, and per measure a struct of the ``low`` and ``high`` edge."""
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(m) for m in BANDS]
    found = texts.groupBy(group).agg(F.count(F.lit(1)).alias("texts"), *others, *quartiles)
    edges = {}
    for name, (*narrowest, below, above) in BANDS.items():
        low, middle, high = (F.get(name, F.lit(i)) for i in range(3))
        width = F.greatest(high - low, F.lit(narrowest[level]))
        edges[name] = F.struct((middle - width * below).alias("low"), (middle + width * above).alias("high"))
    return found.withColumns(edges)


def language_bands(measured: DataFrame) -> DataFrame:
    """Per language (``of``): ``<measure>_low`` and ``<measure>_high``.

    These lie between the edges of the language and those of its script: n texts
    of a language weigh n², as quartiles of a few texts say little, and the script
    weighs ``WEIGHT``².  So verdicts shift little by little as a language grows.  Texts with equal measures count
    once, so that many copies of one text do not make it the norm.
    """
    texts = measured.select("lang", "script", *BANDS).distinct()
    own = _bands(texts, "lang", 0, F.mode("script", True).alias("script")).alias("own")
    wide = _bands(texts, "script", 1).alias("wide")
    both = own.join(wide, F.col("own.script").eqNullSafe(F.col("wide.script")), "left")
    weight = F.col("own.texts") * F.col("own.texts").cast("double")
    edges = []
    for name in BANDS:
        for edge in ("low", "high"):
            mine, common = F.col(f"own.{name}.{edge}"), F.col(f"wide.{name}.{edge}")
            mixed = (mine * weight + common * WEIGHT**2) / (weight + WEIGHT**2)
            edges.append(mixed.alias(f"{name}_{edge}"))
    return both.select(F.col("own.lang").alias("of"), *edges)


def judge_texts(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", lang: str = "lang"
) -> DataFrame:
    """What ``measure_texts`` gives, with ``base_failed`` and ``kept``.

    A text fails at once with under 20 words, or with over 30% of its words in
    repeated windows.  Others are kept if every measure lies within the band of
    their language, drawn from the texts of ``docs`` that did not fail.  A null
    language is a language of its own.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = stored(measure_texts(docs, tokenizer, key, text, lang).withColumn("base_failed", failed), "text-measures")
    bands = small(language_bands(measured.where("not base_failed")))
    inside = F.lit(True)
    for name in BANDS:
        inside &= F.coalesce(F.col(name).between(F.col(f"{name}_low"), F.col(f"{name}_high")), F.lit(True))
    judged = measured.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left")
    return judged.select(
        F.col("key").alias(key), F.col("lang").alias(lang), *_COUNTS, *BANDS, "base_failed",
        (~F.col("base_failed") & inside).alias("kept"),
    )


def document_quality(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's quality measures and whether it is fit for training."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    judged = judge_texts(read_table(spark, tables, "documents"), f"{folder}/piece_bpe_32k.model")
    first = ["doc_id", *_COUNTS, "base_failed", "kept"]
    return judged.select(*first, *BANDS)
