"""Documents with null and repeated ids on their way through the corpus stages."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def _prose(seed: int) -> str:
    """Made-up prose of 60 words."""
    rng = random.Random(seed)
    return " ".join(rng.choice(("river", "stone", "walks", "under", "green", "light", "seven", "birds", "slowly", "home", "the", "a")) for _ in range(60))


def test_null_and_repeated_ids_are_judged_by_row(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    item = spark.read.parquet(f"{tables}/benchmark.parquet").first()["text"]
    same, other, nameless = _prose(1), _prose(2), _prose(3)
    rows = [
        (1, same), (1, same), (2, same), (1, same.upper()), (1, other), (None, nameless), (None, nameless),
        (None, "too short"), (1, "too short"), (1, f"{_prose(4)} {item}"), (None, f"{_prose(5)} {item}"),
    ]
    docs = spark.createDataFrame([(i, text, "en", "web") for i, text in rows], "doc_id long, text string, lang string, source string")

    good = corpus_pipeline.keep_good_texts(spark, docs, tables)
    assert good.columns == docs.columns
    assert sorted(map(str, good.collect())) == sorted(str(r) for r in docs.collect() if r["text"] != "too short")
    apart = corpus_pipeline.keep_one_of_each_group(spark, good, tables)
    clean = corpus_pipeline.drop_test_items(spark, apart, tables)
    got = [(r["doc_id"], r["text"].lower()) for r in clean.collect()]
    assert sorted(got, key=str) == sorted([(1, same), (1, other), (None, nameless)], key=str)
    mixed = corpus_pipeline.mix_to_weights(spark, clean, tables)
    assert {r["doc_id"] for r in mixed.collect()} == {1, None}
    assert corpus_pipeline.write_tokens(spark, mixed, tables).count() == mixed.count()
