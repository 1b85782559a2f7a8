"""Find documents that hold a benchmark's test items, also with small edits."""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from airspace.sources.tables import read_table

#: Characters of test items searched for in one pass over the documents.
PASS_CHARS = 20_000_000
#: Scripts written without spaces: Thai, Lao, Khmer, Burmese, kana and Chinese characters.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
#: A word; in the scripts above, two characters count as one.
_WORD = re.compile(rf"[{_UNSPACED}]{{2}}|[^\W{_UNSPACED}]+")
#: Two characters of one word.
_JOINED = re.compile(rf"[^\W{_UNSPACED}]{{2}}")


def plain(text: str | None) -> str:
    """Lower case, with white space as single spaces: such differences are no edits."""
    return " ".join((text or "").lower().split())


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` begins and ends between words."""
    return not any(_JOINED.fullmatch(text, max(0, at - 1), at + 1) for at in (start, end))


def pieces(item: str, budget: int) -> Iterator[tuple[int, str]]:
    """``item`` cut into ``budget + 1`` pieces of nearly equal length, with their offsets.

    ``budget`` edits cannot touch every piece, so one survives unchanged.
    """
    ends = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return ((a, item[a:b]) for a, b in itertools.pairwise(ends))


def least_edits(item: str, text: str) -> int:
    """Fewest edits that turn ``item`` into some part of ``text`` (Myers' bit-parallel scan).

    Bit ``i`` of ``up`` (``down``) says that the distance rises (falls) from
    row ``i`` to row ``i + 1`` of the current column.
    """
    places: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        places[char] |= 1 << i
    every, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits = every, 0, len(item)
    best = edits
    for char in text:
        same = places.get(char, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rises, falls = down | (every & ~(diagonal | up)), up & diagonal
        edits += bool(rises & last) - bool(falls & last)
        rises, falls = rises << 1, falls << 1  # a match may start anywhere, at no cost
        up, down = (falls | ~(diagonal | rises)) & every, rises & diagonal & every
        best = min(best, edits)
    return best


class _Search:
    """All pieces of a set of test items in one automaton."""

    def __init__(self, items: dict[int, str], edit_share: float, min_chars: int):
        self.short = {i for i, text in items.items() if len(text) < min_chars}
        self.items = {i: (text, 0 if i in self.short else int(len(text) * edit_share)) for i, text in items.items()}
        at: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for i, (text, budget) in self.items.items():
            for offset, piece in pieces(text, budget):
                at[piece].append((i, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in at.items():
            self.automaton.add_word(piece, (len(piece), owners))
        self.automaton.make_automaton()

    def matches(self, text: str) -> dict[int, int]:
        """The items found in ``text``, with their least number of edits."""
        found: dict[int, int] = {}
        starts: dict[int, list[int]] = defaultdict(list)
        for end, (length, owners) in self.automaton.iter(text):
            for item, offset in owners:
                starts[item].append(end + 1 - length - offset)
        for item, places in starts.items():
            pattern, budget = self.items[item]
            if item in self.short:
                if any(stands_alone(text, place, place + len(pattern)) for place in places):
                    found[item] = 0
                continue
            if pattern in text:
                found[item] = 0
                continue
            # Hits of one occurrence lie within the budget of each other.
            places.sort()
            first = previous = places[0]
            for place in [*places[1:], None]:
                if place is not None and place - previous <= budget:
                    previous = place
                    continue
                window = text[max(0, first - budget) : previous + len(pattern) + budget]
                edits = least_edits(pattern, window)
                if edits <= budget:
                    found[item] = min(edits, found.get(item, edits))
                first = previous = place
        return found


def find_test_items(
    docs: DataFrame,
    items: DataFrame,
    edit_share: float = 0.07,
    min_chars: int = 40,
    min_words: int = 3,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Every (document, test item) pair where the document holds the item, with its ``edits``.

    An item may differ by single-character edits up to ``edit_share`` of its
    length; case and white space do not count.  Each item is cut into one piece
    more than it may have edits, all pieces are looked up in one scan of the
    text, and the surroundings of each hit are verified.  Items shorter than
    ``min_chars`` must stand there unedited and as whole words; those that also
    have fewer than ``min_words`` words could stand in any text by chance and are
    not searched for, nor are null items.  Items with equal text are reported
    each.  Only documents with an item have rows.

    The items go to the executors in passes of bounded size, so a large
    collection of benchmarks costs more passes, not more memory.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    numbered = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    schema = f"key {rows.schema['key'].dataType.simpleString()}, item {numbered.schema['item'].dataType.simpleString()}, edits int"
    item_type = to_arrow_type(numbered.schema["item"].dataType)
    total = numbered.agg(F.sum(F.char_length("text"))).first()[0] or 0
    passes = -(-total // PASS_CHARS) or 1

    def search(part: dict[int, tuple[object, str]]):
        texts = {i: text for i, (_, text) in part.items()}

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = _Search(texts, edit_share, min_chars)
            for batch in batches:
                found = [
                    (row, part[i][0], edits)
                    for row, value in enumerate(batch.column("text"))
                    for i, edits in finder.matches(plain(value.as_py())).items()
                ]
                if found:
                    row, item, edits = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("key").take(pa.array(row)), pa.array(item, item_type), pa.array(edits, pa.int32())],
                        ["key", "item", "edits"],
                    )

        return run

    results = []
    for number in range(passes):
        mine = numbered.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).collect()
        part = {i: (r["item"], plain(r["text"])) for i, r in enumerate(mine)}
        part = {i: item for i, item in part.items() if len(item[1]) >= min_chars or len(_WORD.findall(item[1])) >= min_words}
        results.append(rows.mapInArrow(search(part), schema) if part else docs.sparkSession.createDataFrame([], schema))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found.select(F.col("key").alias(key), F.col("item").alias(item_key), "edits")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item with at most 7% of its characters edited."""
    return find_test_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
