"""Operators over small documents, compared with direct versions written for one machine."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from airspace.llm import decontamination, id_coder, near_duplicates, quality_rules, repeated_lines, repeated_passages
from airspace.llm import source_mix, token_counts, token_files
from airspace.llm.components import connected_components

BLANKS = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, lang string, source string, key string, size int, _key int"


def _texts() -> list[str | None]:
    """Made-up documents: copies, edits, shared lines and passages, and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choice("aeiourstln") for _ in range(rng.randint(2, 7))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choice(words) for _ in range(n))

    shared, notice = prose(30), "Home | News | About us"
    long = "\n".join(prose(40) for _ in range(200))
    texts: list[str | None] = [None, "", " ", "\n\n", "one", "  two  spaces ", "▁a ▁ b", "x" * 5000, "é́ ſ İ ß  z", "<|endoftext|> </s> <unk>", long, long]
    texts += [prose(rng.randint(1, 120)) for _ in range(60)]
    texts += [f"{prose(20)}\n{notice if i % 2 else notice.upper() + ' '}\n{prose(20)}" for i in range(14)]
    texts += [f"{prose(9)} {shared} {prose(9)}" for _ in range(6)]
    texts += [texts[20], texts[20], texts[21] + " end", "TO!! THE!! " * 30, prose(14) + "\n" + prose(14)]
    return texts


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    """Keys out of order, null languages and sources, and columns named like those used inside."""
    rows = [(7 * i % 1009, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 4}", "k", i, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


BY_ID = {7 * i % 1009: t or "" for i, t in enumerate(TEXTS)}


def _words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def _tokenizer(name: str) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def _by_id(df) -> dict[int, object]:
    rows = df.collect()
    assert len(rows) == len({r["doc_id"] for r in rows}) == len(BY_ID)
    return {r["doc_id"]: r for r in rows}


def test_token_counts_equal_the_library(docs):
    for name in ("piece_bpe_32k.model", "word_bpe_49k.json"):
        got = _by_id(token_counts.count_tokens(docs, _tokenizer(name), limit=50))
        if name.endswith(".model"):
            whole = sentencepiece.SentencePieceProcessor(model_file=_tokenizer(name)).encode
        else:
            whole = lambda t, model=Tokenizer.from_file(_tokenizer(name)): model.encode(t, add_special_tokens=False).ids
        for key, text in BY_ID.items():
            n = len(whole(text))
            assert (got[key]["n_bytes"], got[key]["n_tokens"], got[key]["over_limit"]) == (len(text.encode()), n, n > 50), text[:50]


def test_token_file_round_trip(docs, spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "ROW_IDS", 3000)
    path = str(tmp_path / "tokens")
    token_files.write_token_file(docs, path, _tokenizer("word_bpe_49k.json"), end_id=2)
    got = {r["key"]: r for r in token_files.read_token_file(spark, path).collect()}
    model, start = Tokenizer.from_file(_tokenizer("word_bpe_49k.json")), 0
    for key in sorted(BY_ID):
        ids = [*model.encode(BY_ID[key], add_special_tokens=False).ids, 2]
        assert np.frombuffer(got[key]["ids"], "<u4").tolist() == ids and got[key]["start"] == start
        start += len(ids)


@pytest.mark.parametrize("ids", [[], [5], [0] * 9000, [65535, 0] * 3000, list(range(5000))], ids=len)
def test_id_blocks_round_trip_and_detect_damage(ids):
    ids = np.array(ids, np.int64)
    blocks, checksums = id_coder.encode(ids)
    assert len(blocks) == -(-len(ids) // id_coder.BLOCK)
    assert (id_coder.decode(blocks, checksums, len(ids)) == ids).all()
    if blocks:
        with pytest.raises(ValueError, match="damaged"):
            id_coder.decode(blocks, [checksums[0] ^ 1, *checksums[1:]], len(ids))


def test_random_ids_round_trip():
    rng = np.random.default_rng(1)
    for size in (1, 2047, 2049, 20_000):
        ids = np.minimum(rng.zipf(1.3, size), 65535)
        assert (id_coder.decode(*id_coder.encode(ids), size) == ids).all()
    with pytest.raises(ValueError, match="below"):
        id_coder.encode(np.array([65536]))


def test_near_duplicates_equal_all_pairs(docs):
    got = _by_id(near_duplicates.group_near_duplicates(docs))
    prints = {}
    for key, text in BY_ID.items():
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {key: key for key in BY_ID}
    for a, b in itertools.combinations(sorted(BY_ID), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    assert {k: (r["fp"] % (1 << 64), r["component"]) for k, r in got.items()} == {k: (prints[k], group[k]) for k in BY_ID}


def test_close_links_split_crowded_tiles(spark, monkeypatch):
    """One crowded ball of fingerprints stays connected when tiles are far smaller than it."""
    monkeypatch.setattr(near_duplicates, "TILE", 8)
    near = [0] + [1 << a | 1 << b for a, b in itertools.combinations(range(24), 2)]
    links = near_duplicates.close_links(spark.createDataFrame([(f,) for f in near], "fp long"), 3)
    parts = connected_components(links).collect()
    assert {r["node"] for r in parts} == set(near) and {r["component"] for r in parts} == {0}


def test_components_of_chains_stars_and_repeats(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (201, 200), (200, 201)]
    random.Random(2).shuffle(edges)
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}


def test_repeated_lines_equal_a_direct_count(docs):
    got = _by_id(repeated_lines.drop_repeated_lines(docs))

    def line_key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANKS))

    found = Counter(k for text in BY_ID.values() for k in {line_key(x) for x in text.split("\n")})
    for key, text in BY_ID.items():
        lines = text.split("\n")
        kept = [x for x in lines if not line_key(x) or found[line_key(x)] < 10]
        assert (got[key]["text"], got[key]["n_lines"], got[key]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert sum(r["n_dropped"] for r in got.values()) == 14


def test_repeated_passages_equal_a_direct_search(docs):
    got = _by_id(repeated_passages.remove_repeated_passages(docs))
    seen: set[tuple[str, ...]] = set()
    for key in sorted(BY_ID):
        words = _words(BY_ID[key])
        windows = [tuple(words[i : i + 13]) for i in range(len(words) - 12)]
        gone = {i + j for i, w in enumerate(windows) if w in seen for j in range(13)}
        seen.update(windows)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (got[key]["text"], got[key]["n_words"], got[key]["n_removed"]) == (kept, len(words), len(gone))


def test_quality_measures_and_verdicts(docs):
    got = _by_id(quality_rules.judge_texts(docs, _tokenizer("piece_bpe_32k.model")))
    for key, text in BY_ID.items():
        words, row = _words(text), got[key]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = len({i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)})
        lines = [x for x in text.split("\n") if x.strip(BLANKS)]
        assert [row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated
        ]
        assert row["base_failed"] == (len(words) < 20 or 100 * repeated > 30 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_quality_bands_tell_labelled_texts_apart(spark):
    """Held-out check: labels are not used by the rules."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    judged = quality_rules.document_quality(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    kept = {(r["quality"], r["kept"]): r["count"] for r in judged.where("not base_failed").groupBy("quality", "kept").count().collect()}
    assert kept.get((1, False), 0) <= 0.02 * kept[1, True]
    assert kept.get((0, True), 0) <= 0.3 * kept[0, False]


def test_water_filling_equals_the_iterative_version(spark):
    rng = random.Random(3)
    for _ in range(3):
        sources = [(f"s{i}", rng.choice([0, 5, 40, 1000]), float(rng.choice([0, 1, 2, 5]))) for i in range(9)]
        df = spark.createDataFrame(sources, "source string, source_size long, weight double")
        got = {r["source"]: r["target"] for r in source_mix.water_fill(df, "source", 1.5, 2.0).collect()}
        left, open_, want = 1.5 * sum(s for _, s, _ in sources), {n: (2.0 * s, w) for n, s, w in sources if w and s}, defaultdict(float)
        while open_:
            level = left / sum(w for _, w in open_.values())
            full = {n for n, (cap, w) in open_.items() if w * level >= cap}
            for name in full or set(open_):
                cap, weight = open_.pop(name)
                want[name] = cap if full else weight * level
            left -= sum(want[n] for n in full)
        assert got == pytest.approx({n: want[n] for n, _, _ in sources})


def test_mix_meets_targets_and_repeats_itself(docs):
    got = _by_id(source_mix.mix_sources(docs))
    again = _by_id(source_mix.mix_sources(docs.repartition(3)))
    assert {k: r["taken"] for k, r in got.items()} == {k: r["taken"] for k, r in again.items()}
    sources = {7 * i % 1009: None if i % 7 == 0 else f"s{i % 4}" for i in range(len(TEXTS))}
    taken, target = Counter(), {}
    for key, row in got.items():
        assert row["size"] == len(_words(BY_ID[key])) and row["taken"] <= 2 * row["size"]
        taken[sources[key]] += row["taken"]
        target[sources[key]] = row["target"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    mixed = source_mix.apply_mix(docs, source_mix.mix_sources(docs))
    assert mixed.columns == docs.columns and mixed.count() > len(BY_ID) / 2


def test_repeated_rows_are_not_multiplied_by_the_mix(spark):
    """Two equal rows of ten words share a target of thirty: one is taken twice, so both are."""
    twice = spark.createDataFrame([(1, "word " * 10, "a")] * 2, "doc_id long, text string, source string")
    assert source_mix.apply_mix(twice, source_mix.mix_sources(twice)).count() == 4


def test_edit_scan_equals_the_full_table():
    rng = random.Random(4)
    for _ in range(500):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randint(1, 14))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            row = list(itertools.accumulate(range(1, len(b) + 1), lambda left, j, r=row, x=x: min(left + 1, r[j] + 1, r[j - 1] + (x != b[j - 1])), initial=i))
        assert decontamination.least_edits(a, b) == min(row)


def test_test_items_are_found_with_edits(docs, spark):
    item = "Which of these planets has the longest day when measured against the stars?"
    changed = item.replace("planets", "plan3ts").upper().replace(" ", "\n ")
    held = [(2001, f"intro {item} outro"), (2002, f"x {changed} y"), (2003, "Which of these planets has rings?"), (2004, None)]
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "the"), (5, item)], "item_id int, text string")
    rows = decontamination.find_test_items(docs.select("doc_id", "text").union(spark.createDataFrame(held, "doc_id long, text string")), items)
    assert sorted(map(tuple, rows.collect())) == [(2001, 1, 0), (2001, 5, 0), (2002, 1, 1), (2002, 5, 1)]
    assert decontamination.find_test_items(docs, items.limit(0)).collect() == []


def test_short_test_items_are_found_as_whole_words(spark):
    items = spark.createDataFrame([(1, "Who wrote the novel Moby-Dick?"), (2, "the"), (3, "is it far"), (4, "谁写了小说白鲸记")], "item_id int, text string")
    texts = ["Q: who wrote  the novel\nMoby-Dick? A: Melville", "Who wrote the novel Moby Dick?", "this it farms", "Is it far?", "问题谁写了小说白鲸记吗", "is it farther; is it far"]
    rows = decontamination.find_test_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items)
    assert sorted(map(tuple, rows.collect())) == [(0, 1, 0), (3, 3, 0), (4, 4, 0), (5, 3, 0)]


def test_empty_tables_give_empty_results(docs, spark, tmp_path):
    none, piece = docs.limit(0), _tokenizer("piece_bpe_32k.model")
    path = str(tmp_path / "none")
    token_files.write_token_file(none, path, _tokenizer("word_bpe_49k.json"), end_id=2)
    for result in (
        token_counts.count_tokens(none, piece, 5), token_files.read_token_file(spark, path), near_duplicates.group_near_duplicates(none),
        repeated_lines.drop_repeated_lines(none), repeated_passages.remove_repeated_passages(none),
        quality_rules.judge_texts(none, piece), source_mix.mix_sources(none),
    ):
        assert result.collect() == []


def test_digests_are_of_the_kept_text(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    whole = {r["doc_id"]: r for r in repeated_lines.documents_without_repeated_lines(spark, root).where("n_dropped = 0").collect()}
    assert whole and all(r["kept_sha256"] == hashlib.sha256(texts[k].encode()).hexdigest() for k, r in whole.items())
    index = {r["doc_id"]: r for r in token_files.document_token_file(spark, root).collect()}
    model = Tokenizer.from_file(_tokenizer("word_bpe_49k.json"))
    for key in list(texts)[:20]:
        ids = np.array([*model.encode(texts[key], add_special_tokens=False).ids, 2], "<u4")
        assert index[key]["ids_crc32"] == zlib.crc32(ids.tobytes())
