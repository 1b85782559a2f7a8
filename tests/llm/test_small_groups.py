"""Rare languages are judged like common ones, and the encoder's memory stays bounded.  All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from airspace.llm import encoders, quality_rules

WORDS = "the river runs past old mills and quiet fields where farmers mend their stone walls before winter comes".split()


def _prose(seed: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) for _ in range(60 + seed % 40))


def _noise(seed: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choice("x#$%&|<>~^q") for _ in range(6)) for _ in range(60))


@pytest.mark.parametrize("members", [1, 5, 29, 30, 31])
def test_verdicts_do_not_depend_on_the_size_of_a_language(spark, members):
    """A rare language holds ordinary texts and one of symbol noise, beside a common one in the same script."""
    rows = [(i, "en", _prose(i)) for i in range(200)]
    rows += [(1000 + i, "xx", _prose(500 + i)) for i in range(members)] + [(2000, "xx", _noise(1))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    judged = quality_rules.judge_texts(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    assert [r.doc_id for r in judged.where("not kept").collect()] == [2000]


def test_entropy_covers_the_whole_text():
    apart, same = np.arange(64), np.zeros(63, int)
    assert quality_rules.token_entropy(apart) == 6
    assert quality_rules.token_entropy(np.concatenate([apart, same])) < 3.2
    assert quality_rules.token_entropy(same[:32]) == 1
    assert quality_rules.token_entropy(apart[:32]) == 6
    assert quality_rules.token_entropy(apart[:0]) is None


def test_main_script():
    assert quality_rules.main_script("Привет, world!") == "CYRILLIC"
    assert quality_rules.main_script("日本 12") == "CJK"
    assert quality_rules.main_script("12 #$%") is None


@pytest.mark.parametrize("file", ["piece_bpe_32k.model", "word_bpe_49k.json"])
def test_texts_without_spaces_are_not_remembered(file, monkeypatch):
    monkeypatch.setattr(encoders, "REMEMBERED_BYTES", 20_000)
    path, chosen = f"{os.environ['TOKENIZER_DIR']}/{file}", random.Random(3)
    texts = ["".join(chosen.choice("天地玄黃宇宙洪荒日月盈昃") for _ in range(3000)) for _ in range(20)]
    texts += [" ".join(str(chosen.random()) for _ in range(50)) for _ in range(40)]
    together = encoders.Encoder(path).encode(texts)
    kept = encoders.Encoder(path)
    for text, ids in zip(texts, together, strict=True):
        assert kept.encode([text]) == [ids]
        assert sum(len(piece) + len(ids) for piece, ids in kept._known.items()) < 40_000


def test_a_word_is_encoded_once_for_all_marks_after_it():
    words = encoders.Encoder(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    list(words.encode_column(pa.array(["tower tower. Take-off from tower, tower?!", "tower) tower\ntower: tower;"])))
    assert [piece for piece in words._known if "tower" in piece] == ["tower"]


def test_words_of_a_column_equal_the_library():
    # Made-up text of letters, marks and signs that change when they are normalised.
    signs = [*"aZéßİıÅ'sStT.,;:!?#$%&*()|<>-_0٣½  \n\t̸́क़µªΣД日ﬁ;　", "<|endoftext|>", "'ll", "'RE"]
    chosen = random.Random(5)
    texts = ["".join(chosen.choices(signs, k=chosen.randrange(30))) for _ in range(5000)] + [None, ""]
    words = encoders.Encoder(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    got = [np.frombuffer(ids, words.dtype).tolist() for ids in words.encode_column(pa.array(texts).slice(1))]
    assert got == [library.encode(text or "", add_special_tokens=False).ids for text in texts[1:]]
