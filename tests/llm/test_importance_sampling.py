"""Importance scores and ranks compared with a direct version for one machine."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from airspace.llm import importance_sampling


def _words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _features(text: str | None, max_words: int) -> list[int]:
    words = _words(text)
    runs = [" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(r.encode()) % 10_000 for r in runs]


def _expected(docs: list[tuple], target: list[str | None], max_words: int) -> list[tuple]:
    s, t = (Counter(f for text in texts for f in _features(text, max_words)) for texts in ([d[1] for d in docs], target))
    all_s, all_t, rows = s.total(), t.total(), []
    for key, text in docs:
        found = _features(text, max_words)
        gains = [math.floor(1000 * math.log((t[f] + 1) * (all_s + 10_000) / ((s[f] + 1) * (all_t + 10_000)))) for f in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        rows.append((key, len(_words(text)), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    return rows


def _made_up(n: int) -> tuple[list[tuple], list[str | None]]:
    """Texts over a few hundred invented words, the target's over the first of them; odd texts included."""
    rng = random.Random(9)
    words = ["".join(rng.choice("aeioust7éЖ漢") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    texts = [None, "", " - ", "A a'a", "漢" * 30_000] + [" ".join(rng.choices(words, k=rng.randint(1, 60))).title() for _ in range(n)]
    return list(enumerate(texts)), [None, ""] + [" ".join(rng.choices(words[:40], k=30)) for _ in range(20)]


@pytest.mark.parametrize("max_words", [1, 2])
def test_scores_equal_the_formula(spark, max_words):
    docs, target = _made_up(80)
    df = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, key string").repartition(4)
    got = importance_sampling.score_documents(df, spark.createDataFrame([(t,) for t in target], "text string"), max_words)
    assert sorted(map(tuple, got.collect())) == _expected(docs, target, max_words)


@pytest.mark.parametrize("share", [(1, 2), (1, 1), (0, 1), (1, 1000)])
def test_ranks_equal_one_sort(spark, monkeypatch, share):
    """Many segments over scores with ties; null and repeated keys, one of them in a third of the rows."""
    monkeypatch.setattr(importance_sampling, "SEGMENTS", 7)
    monkeypatch.setattr(importance_sampling, "SAMPLES", 3)
    rng = random.Random(10)
    rows = [(rng.choice([None, 5, *range(100)]), rng.randint(0, 30), rng.randint(-5, 5)) for _ in range(400)] + [(5, 25, 2)] * 200
    df = spark.createDataFrame(rows, "doc_id long, n_words long, score long").repartition(5)
    got = importance_sampling.rank_highest(df, share, "n_words >= 20").collect()
    assert Counter(tuple(r[:3]) for r in got) == Counter(rows)
    order = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[2], r[0] is None, r[0] or 0))
    drawn = order[: len(order) * share[0] // share[1]]
    ranked = sorted((r for r in got if r["rank"] is not None), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(drawn) + 1))
    assert [(r["score"], r["doc_id"]) for r in ranked] == [(r[2], r[0]) for r in drawn]


def test_no_documents_and_no_target(spark):
    none = spark.createDataFrame([], "doc_id string, text string")
    one = spark.createDataFrame([("a", "word " * 20)], "doc_id string, text string")
    assert importance_sampling.rank_highest(importance_sampling.score_documents(none, one), (1, 2), "true").collect() == []
    assert importance_sampling.rank_highest(importance_sampling.score_documents(one, none), (1, 1), "true").first()["rank"] == 1
