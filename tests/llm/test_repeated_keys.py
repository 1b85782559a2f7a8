"""Removal of repeated lines and passages where ids are null or shared, compared with direct versions."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import xxhash

from airspace.llm import repeated_lines, repeated_passages


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: half without an id, some ids shared by different texts, and rows given twice."""
    rng = random.Random(12)
    words = ["".join(rng.choice("aeioust") for _ in range(4)) for _ in range(90)]
    passage, notice = " ".join(rng.choices(words, k=20)), "All rights reserved"
    found = [(None if i % 2 else i % 12, f"{' '.join(rng.choices(words, k=i % 40))}\n{notice if i % 3 else passage}\n{i}") for i in range(60)]
    return found + found[:7] + [(None, None), (0, None), (0, "")]


def test_lines_are_judged_by_row(spark, rows):
    got = repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), min_docs=10)
    found = Counter(k for _, text in rows for k in {x.strip().lower() for x in (text or "").split("\n")} if k)
    want = Counter()
    for key, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if found[x.strip().lower()] < 10]
        want[key, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    assert Counter(map(tuple, got.collect())) == want


def test_passages_stay_in_the_first_document(spark, rows):
    """By id, null last; texts that share an id in the order of their hash, repeated rows as one document."""
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))

    def place(doc: tuple) -> tuple:
        digest = xxhash.xxh64_intdigest(doc[1].encode(), 42)
        return doc[0] is None, doc[0] or 0, digest - (digest >> 63 << 64)

    cut, seen = {}, set()
    for doc in sorted({(key, text or "") for key, text in rows}, key=place):
        words = doc[1].split()
        windows = [tuple(words[i : i + 13]) for i in range(len(words) - 12)]
        gone = {i + j for i, w in enumerate(windows) if w in seen for j in range(13)}
        seen.update(windows)
        cut[doc] = doc[0], " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)
    assert Counter(map(tuple, got.collect())) == Counter(cut[key, text or ""] for key, text in rows)
