"""Spelling variants compared with a search over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from airspace.llm import spelling_variants


def _near(a: str, b: str) -> bool:
    """Whether exactly one edit turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(texts: list[str | None], min_chars: int, min_count: int, ratio: int) -> set[tuple]:
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = {w: c for w, c in Counter(runs).items() if len(w) >= min_chars and c >= min_count}
    near = {w: sorted((-n[v], v) for v in n if _near(w, v)) for w in n}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= ratio * n[w] else None for w in n}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def _texts() -> list[str | None]:
    """Made-up words over few letters, so that many are near each other; runs of one letter included."""
    rng = random.Random(8)
    base = ["".join(rng.choice("aabé") for _ in range(rng.randint(3, 6))) for _ in range(60)]
    texts: list[str | None] = [None, "", "aaaa AAAA aaaaa", "Éaaa éaaa a×aa", "x" * 50_000, "1 2 - _ ĀaaaĀ"]
    for _ in range(150):
        texts.append(" ".join(base[min(int(rng.paretovariate(0.6)) - 1, 59)] for _ in range(rng.randint(1, 60))))
    # Very long words; the first two lie on either side of the length from which hashes stand in for rotations.
    long = ["ab" * 50, "ab" * 50 + "b", "ab" * 51, "ab" * 49 + "aab", "é" + "ab" * 49 + "b"]
    texts += [" ".join(w for i, w in enumerate(long) for _ in range(6**i if i < 4 else 5))]
    return texts + texts[-5:]


@pytest.mark.parametrize(("min_count", "ratio"), [(1, 2), (4, 5)])
def test_variants_equal_a_search_over_all_pairs(spark, min_count, ratio):
    texts = _texts()
    docs = spark.createDataFrame([(None, t, i, "w") for i, t in enumerate(texts)], "doc_id long, text string, n int, word string")
    rows = [tuple(r) for r in spelling_variants.group_variants(docs.repartition(5), 4, min_count, ratio).collect()]
    want = _expected(texts, 4, min_count, ratio)
    assert len(rows) == len(want) and set(rows) == want
    assert ratio > 2 or any(form and root != form for _, form, root, *_ in rows)


def test_no_documents_and_bad_ratio(spark):
    none = spark.createDataFrame([], "text string")
    assert spelling_variants.group_variants(none).collect() == []
    with pytest.raises(ValueError, match="ratio"):
        spelling_variants.group_variants(none, ratio=1)


def test_counts_do_not_depend_on_how_often_a_task_passes_them_on(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "COUNTED", 1)
    docs = spark.createDataFrame([("orchard orchard garden",), ("garden orchard",)], "text string")
    assert {tuple(r) for r in spelling_variants.count_words(docs, 6, 2).collect()} == {("orchard", 3), ("garden", 2)}
