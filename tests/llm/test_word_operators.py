"""SimHash groups, repeated passages, benchmark hits and tokens against brute force."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from playlake.llm import byte_bpe, decontamination, simhash, substring_dedup
from playlake.llm.components import connected_components
from playlake.llm.text_arrays import RangeHash, utf8, words_of
from tests.llm.conftest import documents


def blank_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def fingerprint(text) -> int:
    words = blank_words(fold(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("ab Z\né", max_size=400), max_size=4))
def test_fingerprints_match_the_definition(texts):
    found = simhash.fingerprints_of(words_of(*utf8(pa.array(texts, pa.string())), lower=True))
    assert found.tolist() == [fingerprint(t) for t in texts]


def test_near_duplicates_match_brute_force(spark, odd_texts):
    rows = simhash.near_duplicates(documents(spark, odd_texts)).collect()
    prints = {(i, fingerprint(t)) for i, t in odd_texts}
    assert len(rows) == len(odd_texts)
    assert {(r.doc_id, r.fingerprint % (1 << 64)) for r in rows} == prints
    group = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if (a[1] ^ b[1]).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[a]:
                    group[p] = group[a]
    for r in rows:
        members = [i for i, _ in group[r.doc_id, r.fingerprint % (1 << 64)] if i is not None]
        assert r.component_id == min(members, default=None)


def test_close_pairs_lists_each_pair_once(spark):
    rng = np.random.default_rng(3)
    values = {0, -1, 1 << 62, -(1 << 63)}
    for base in rng.integers(-2 ** 63, 2 ** 63, 40):
        values.add(int(base))
        for _ in range(5):
            a, b = rng.integers(0, 64, 2)
            values.add(int(np.int64(base) ^ np.int64(np.uint64(1) << np.uint64(a)) ^ np.int64(np.uint64(1) << np.uint64(b))))
    pairs = [tuple(r) for r in simhash.close_pairs(
        spark.createDataFrame([(v,) for v in values], "fingerprint bigint")).collect()]
    expected = {(a, b) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2}
    assert len(pairs) == len(set(pairs)) and set(pairs) == expected


def test_close_pairs_are_not_broadcast(spark, capsys):
    simhash.close_pairs(spark.createDataFrame([(1,), (3,)], "fingerprint bigint")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_range_hashes_need_little_more_memory_than_they_keep():
    text = np.frombuffer(b"some words " * 100_000, np.uint8)
    tracemalloc.start()
    hashes = RangeHash(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 28 * len(text)
    starts = np.arange(0, len(text), 11 * 997)
    assert len(np.unique(hashes.of(starts, starts + 10))) == 1


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 30)] + [(3, 900), (900, 3), (5, 5)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys(range(7, 30), 7), 3: 3, 900: 3}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def brute_removed(texts):
    seen, result = set(), []
    order = sorted(range(len(texts)), key=lambda k: (texts[k][0] is None, texts[k][0] or 0, texts[k][1] is None, texts[k][1] or ""))
    for k in order:
        words = blank_words(texts[k][1])
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        result.append((texts[k][0], len(words), len(gone), kept))
    return sorted(result, key=str)


def test_repeated_passages_match_brute_force(spark, odd_texts):
    # Rows without an id have no order among themselves, so one of them is enough here.
    texts = [t for t in odd_texts if t != (None, None)]
    rows = substring_dedup.without_repeats(documents(spark, texts)).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, " ".join(blank_words(r.text))) for r in rows), key=str) == brute_removed(texts)
    unchanged = {(i, t or "") for i, t in texts} & {(r.doc_id, r.text) for r in rows}
    assert {(r.doc_id, r.text) for r in rows if r.n_removed == 0} <= unchanged


def test_passages_repeat_at_any_offset(spark):
    word = lambda k: f"w{k}"
    passage = [word(k) for k in range(33)]
    texts = [(i, " ".join([f"x{i}-{j}" for j in range(i)] + passage + [f"y{i}"])) for i in range(24)]
    texts.append((50, " ".join(passage[:19] + ["cut"] + passage[14:])))
    rows = substring_dedup.without_repeats(documents(spark, texts)).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in rows), key=str) == brute_removed(texts)


def test_groups_grow_with_the_corpus():
    rows = {total: substring_dedup.group_count(total, 8) ** 2 for total in (10 ** 12, 10 ** 14)}
    assert 50 < rows[10 ** 14] / rows[10 ** 12] < 200
    assert substring_dedup.group_count(10 ** 9, 8) == 10 ** 9 // substring_dedup.GROUP_BYTES + 1


def test_text_ids_are_ordered(spark):
    passage = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([("b", passage + " tail"), ("a", "head " + passage), (None, passage)], "doc_id string, text string")
    found = {r.doc_id: r.n_removed for r in substring_dedup.without_repeats(docs).collect()}
    assert found == {"a": 0, "b": 30, None: 30}


ITEM_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_hits(text, items):
    words, hit, found = ITEM_WORDS.findall(fold(text)), set(), set()
    for item, item_text in items:
        target = ITEM_WORDS.findall(fold(item_text))
        n = min(10, len(target))
        for i in range(len(target) - n + 1 if n else 0):
            for j in range(len(words) - n + 1):
                if words[j:j + n] == target[i:i + n]:
                    hit.update(range(j, j + n))
                    found.add("" if item is None else str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_hits_match_brute_force(spark, odd_texts, block_bytes):
    base = odd_texts[10][1]
    items = [(1, " ".join(base.split()[3:30])), (2, "ONE, two"), (2, "ONE, two"), (3, None), (4, "..."), (5, "go go go"),
             (None, "end 1984"), (12, " ".join(base.split()[8:40])), (13, "日本語1 " * 3), (14, "x " * 12)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    texts = [(i, t) for i, t in odd_texts if len(t or "") < 60000] + [(99, "go " * 12 + "x " * 11)]
    rows = decontamination.contaminated(documents(spark, texts), benchmark, block_bytes=block_bytes).collect()
    found = sorted(((r.doc_id, r.n_words, sum(r.spans[1::2]) - sum(r.spans[::2]), r.item_ids) for r in rows), key=str)
    assert found == sorted(((i, *brute_hits(t, items)) for i, t in texts), key=str)
    assert any(r.item_ids for r in rows)


def test_candidates_of_few_words_are_made_in_pieces(spark, monkeypatch):
    pick = np.random.default_rng(2)
    text = " ".join(pick.choice(["0", "1"], 3000))
    items = [(k, text[40 * k:40 * k + 60]) for k in range(60)]
    found = lambda: decontamination.contaminated(documents(spark, {1: text}), spark.createDataFrame(items, "item_id int, text string")).first()
    whole = found()
    monkeypatch.setattr(decontamination, "PIECE", 500)
    assert found() == whole and whole.item_ids == sorted(str(k) for k, _ in items)


@pytest.fixture(scope="session")
def bpe():
    return byte_bpe.codec(byte_bpe.read_ranks())


@settings(max_examples=150, deadline=None)
@given(st.text(st.sampled_from(" \n\t 　abS'st1é日🎵!-\x1c"), max_size=90), st.integers(1, 12))
def test_tree_encoding_equals_whole_encoding(bpe, text, leaf):
    tokens = byte_bpe.encode_text(bpe, text, leaf)
    assert tokens == bpe.encode_ordinary(text)
    assert byte_bpe.decode_tokens(bpe, np.array(tokens, "<u4"), leaf) == text.encode()


def test_encoding_round_trip(spark, odd_texts):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library: tiktoken.Encoding = byte_bpe.codec(ranks)
    rows = byte_bpe.decode(byte_bpe.encode(documents(spark, odd_texts), ranks), ranks).collect()
    digest = lambda b: hashlib.sha256(b).hexdigest()
    expected = [(i, len(ids := library.encode_ordinary(t or "")), digest(np.array(ids, "<u4").tobytes()), digest((t or "").encode()))
                for i, t in odd_texts]
    assert sorted(((r.doc_id, r.n_tokens, digest(r.tokens), digest(r.decoded)) for r in rows), key=str) == sorted(expected, key=str)


def test_empty_tables(spark):
    empty, items = documents(spark, []), spark.createDataFrame([], "item_id bigint, text string")
    ranks = byte_bpe.read_ranks()
    assert simhash.near_duplicates(empty).count() == 0
    assert substring_dedup.without_repeats(empty).count() == 0
    assert decontamination.contaminated(empty, items).count() == 0
    assert byte_bpe.decode(byte_bpe.encode(empty, ranks), ranks).count() == 0
    one = documents(spark, {1: "some words"}).withColumn("part", F.lit(1)).withColumn("grp", F.lit(2))
    assert decontamination.contaminated(one, items).first().item_ids == []
    assert substring_dedup.without_repeats(one).first().text == "some words"


def test_texts_are_encoded_and_decoded_by_one_worker(spark, odd_texts, capsys):
    ranks, docs = byte_bpe.read_ranks(), documents(spark, odd_texts)
    both = corpus_pipeline.tokens(spark, docs, "")
    both.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    apart = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    assert both.schema == apart.schema and both.exceptAll(apart).count() == apart.exceptAll(both).count() == 0
