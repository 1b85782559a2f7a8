"""Group the spelling variants of a corpus's words under their most frequent form.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  Near words are found through permuterm rotations: a word is
marked with a terminator and rotated so that the edited character comes last.
What stands before it is then the same for both words, so near words share a
range of the sorted rotations, and no word is ever compared with all others.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspace.llm.storage import stored

#: Latin letters, with those of the Latin-1 supplement.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Sorts before every letter and is none itself.
END = "$"
#: Distinct words counted in a task before they are passed on.
COUNTED = 300_000
#: Code points up to which a word's rotations are written out; for longer ones, hashes stand in.
LONG = 100


def lower_ascii(text: str) -> str:
    """``text`` with A-Z, and no other letter, in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(docs: DataFrame, min_chars: int = 6, min_count: int = 5, text: str = "text") -> DataFrame:
    """Each ``word`` of ``min_chars`` code points or more and its count ``n``, if at least ``min_count``."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

        seen: Counter[str] = Counter()
        words = re.compile(f"{LETTERS.pattern[:-1]}{{{min_chars},}}")
        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:
                    seen.update(words.findall(lower_ascii(value.as_py())))
                if len(seen) > COUNTED:
                    yield rows()
                    seen.clear()
        yield rows()

    found = docs.select(F.col(text)).mapInArrow(counts, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def short_name(word: str) -> Column:
    """The word itself, or for one above ``LONG`` its start and a digest, so that it can be repeated cheaply."""
    col = F.col(word)
    return F.when(F.char_length(col) <= LONG, col).otherwise(F.concat(F.left(col, F.lit(LONG)), F.lit(END), F.md5(col)))


def rotations(words: DataFrame) -> DataFrame:
    """The rotations of each word, filed under what is left of them without the edited character.

    A word stands under each of its rotations as a whole (``edited`` is empty:
    another word may have one more character there), and under each without
    its last character (``edited``).  ``once`` marks the first of a run of
    equal characters: taking out any of them gives the same word, so only
    this one counts as an insertion or deletion.
    """
    word, size = F.col("word"), F.char_length("word")
    turns = F.transform(
        F.sequence(F.lit(0), size),
        lambda i: F.struct(
            F.concat(F.substr(word, i + 1), F.lit(END), F.substr(word, F.lit(1), i)).alias("shared"),
            F.lit("").alias("edited"),
            F.lit(True).alias("once"),
        ),
    )
    edits = F.transform(
        F.sequence(F.lit(1), size),
        lambda i: F.struct(
            F.concat(F.substr(word, i + 1), F.lit(END), F.substr(word, F.lit(1), i - 1)).alias("shared"),
            F.substr(word, i, F.lit(1)).alias("edited"),
            ((i == 1) | (F.substr(word, i - 1, F.lit(1)) != F.substr(word, i, F.lit(1)))).alias("once"),
        ),
    )
    short = words.where(size <= LONG).select("name", "n", F.explode(F.concat(turns, edits)).alias("turn"))
    schema = "name string, n long, shared string, edited string, once boolean"
    # The longest short words are also filed like long ones, to meet those with one more character.
    return short.select("name", "n", "turn.*").union(words.where(size >= LONG).mapInArrow(_hashed_rotations, schema))


def _hashed_rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``rotations`` with a hash for either part of each, so that a long word takes linear time and space."""

    def step(h: int, char: str) -> int:
        return (h * 0x1F3D5B79A2C4E687 + ord(char)) % ((1 << 89) - 1)

    for batch in batches:
        for word, n, name in zip(*(batch.column(c).to_pylist() for c in ("word", "n", "name")), strict=True):
            size = len(word)
            start = [*accumulate(word, step, initial=1)]
            rest = [*accumulate(reversed(word), step, initial=1)][::-1]
            rows = [(f"{rest[i]:x}{END}{start[i]:x}", "", True) for i in range(size + 1)]
            if size > LONG:
                rows += [(f"{rest[i + 1]:x}{END}{start[i]:x}", word[i], i == 0 or word[i - 1] != word[i]) for i in range(size)]
            shared, edited, once = zip(*rows, strict=True)
            columns = [pa.array([name] * len(rows)), pa.array([n] * len(rows)), *map(pa.array, (shared, edited, once))]
            yield pa.RecordBatch.from_arrays(columns, ["name", "n", "shared", "edited", "once"])


def nearest_forms(words: DataFrame) -> DataFrame:
    """For each word with near words: their number ``n_near`` and the most frequent as ``best``.

    ``best`` is a struct of ``less`` (the negated count) and ``name``, so the
    smallest word wins a tie.  A range of rotations holds one word at most for
    each possible character and one without it, so ranges stay small however
    large the vocabulary is.
    """
    member = F.struct((-F.col("n")).alias("less"), "name", "edited", "once")
    ranges = (
        rotations(words).repartitionByRange("shared")
        .groupBy("shared").agg(F.array_sort(F.collect_list(member)).alias("members"))
        .where(F.size("members") > 1)
    )

    def is_near(a, b):
        replaced = (a["edited"] != "") & (b["edited"] != "")
        return (a["name"] != b["name"]) & (replaced | (a["once"] & b["once"]))

    near = F.transform(
        "members", lambda a: F.struct(a["name"].alias("name"), F.filter("members", lambda b: is_near(a, b)).alias("near"))
    )
    first = F.get("of.near", F.lit(0))
    return (
        ranges.select(F.explode(near).alias("of")).where(F.size("of.near") > 0)
        .select("of.name", F.size("of.near").alias("n"), F.struct(first["less"].alias("less"), first["name"].alias("name")).alias("best"))
        .groupBy("name").agg(F.sum("n").alias("n_near"), F.min("best").alias("best"))
    )


def group_variants(
    docs: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5, text: str = "text"
) -> DataFrame:
    """The words of ``docs`` with the form each is a variant of.

    Words are runs of Latin letters with A-Z in lower case, of ``min_chars``
    code points and ``min_count`` occurrences or more.  Returns ``word``, its
    count ``n``, the number of near words ``n_near``, and the most frequent of
    these as ``form`` with its count ``form_n``, if it is at least ``ratio``
    times as frequent as the word; else both are null.  ``root`` is the end
    of the chain of forms, the word itself if it has none.  Of equally
    frequent forms the smallest counts (any of them, if they only differ
    after ``LONG`` code points).  Null and empty texts have no words; repeated
    rows count each time.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could form a circle")
    words = stored(count_words(docs, min_chars, min_count, text).withColumn("name", short_name("word")), "corpus-words")
    best = nearest_forms(words).withColumnRenamed("name", "of")
    is_form = -F.col("best.less") >= ratio * F.col("n")
    linked = stored(
        words.join(best, F.col("name") == F.col("of"), "left").select(
            "word", "name", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.name")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    # Counts grow by ``ratio`` from form to form, which bounds the chains; each pass doubles the steps followed.
    most = linked.agg(F.max("n")).first()[0] or 1
    longest = math.log(max(1, most / min_count), ratio) + 1
    steps = linked.where("form is not null").select("name", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest + 1))):
        after = steps.select(F.col("name").alias("at"), F.col("root").alias("next"))
        steps = steps.join(after, F.col("root") == F.col("at"), "left").select("name", F.coalesce("next", "root").alias("root"))
    found = linked.join(steps.withColumnRenamed("name", "of"), F.col("name") == F.col("of"), "left")
    for column in ("form", "root"):
        whole = words.where(F.char_length("word") > LONG).select(F.col("name").alias(f"{column}_name"), F.col("word").alias(f"{column}_word"))
        found = found.join(whole, F.col(column) == F.col(f"{column}_name"), "left")
    return found.select(
        "word", F.coalesce("form_word", "form").alias("form"), F.coalesce("root_word", "root", "word").alias("root"), "n", "n_near", "form_n"
    )
