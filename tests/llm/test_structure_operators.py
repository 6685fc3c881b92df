"""Periodic runs, shared beginnings of conversations and shingle joins against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playlake.llm import jobs, periodic_runs, shingle_join
from playlake.llm.conversation_trie import conversation_paths, prefix_trie
from playlake.llm.text_arrays import utf8, words_of
from tests.llm.conftest import documents


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# ---------------------------------------------------------------- periodic runs


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=40))
def test_lyndon_lengths_match_the_definition(values):
    ranks = [sorted(set(values)).index(v) for v in values]
    ends = [next((j for j in range(i + 1, len(values)) if values[j:] < values[i:]), len(values)) for i in range(len(values))]
    assert periodic_runs.lyndon_lengths(ranks, len(set(values))) == [e - i for i, e in enumerate(ends)]


def brute_runs(w, least=12):
    found = {}
    for p in range(1, len(w) // 2 + 1):
        start = 0
        for i in range(len(w) - p + 1):
            if i + p == len(w) or w[i] != w[i + p]:
                if i + p - start >= max(2 * p, least):
                    found.setdefault((start, i + p - start), p)  # the smallest period comes first
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def repetitive(pick, blocks):
    return " ".join(" ".join((pick.choices("abcd"[:pick.randint(1, 4)], k=pick.randint(1, 9)) * 7)[:pick.randint(1, 45)]) for _ in range(blocks))


def test_runs_match_brute_force(spark, odd_texts):
    pick = random.Random(2)
    texts = [(i, t) for i, t in odd_texts if len(t or "") < 20000]
    texts += [(100 + i, repetitive(pick, i % 5)) for i in range(200)] + [(500, "x " * 11), (501, "x " * 12), (501, "a b\n" * 400)]
    found = periodic_runs.collapse_runs(documents(spark, texts)).collect()
    expected = []
    for i, text in texts:
        w, runs = words(text), brute_runs(words(text))
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        expected.append((i, len(w), runs, " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in found), key=str) == sorted(expected, key=str)


def test_run_digests(spark):
    rows = {r.doc_id: r for r in jobs.collapsed_runs(documents(spark, {1: "q " + "a b c " * 5 + "z " * 15, 2: None, 3: "plain"})).collect()}
    assert tuple(rows[1]) == (1, 2, 1, 15, 3, 5000, sha("1,15,3\n16,15,1\n"), sha("q a b c z"))
    assert tuple(rows[2]) == (2, 0, None, None, None, None, sha(""), sha(""))
    assert rows[3].collapsed_sha256 == sha("plain")


# ---------------------------------------------------------------- beginnings of conversations


def brute_trie(turns: dict):
    members = {}
    for c, path in turns.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
    rows = set()
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = sorted(c for c in convs if len(turns[c]) == len(path))
        rows.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                  sum(len(p) == len(path) + 1 for p in below), sum(not any(q[:-1] == p for q in members if q) for p in below),
                  sum((len(members[p]) - 1) * len(words(p[-1][1])) for p in below if p), sha(",".join(map(str, ends)))))
    return rows


def test_trie_matches_brute_force(spark):
    # Made-up turns: few different ones, so that conversations share their beginnings.
    pick = random.Random(8)
    choices = [("user", "hi there"), ("user", ""), ("assistant", "hi there"), ("", "one two  three"), ("u", "ser")]
    turns = {c: pick.choices(choices, k=pick.randint(0, 5)) for c in range(90)} | {200 + c: [choices[0]] * 9 for c in range(30)}
    # Long ones: alone from some depth on, equal to the end, and parting late.
    turns |= {300: pick.choices(choices, k=40), 301: pick.choices(choices, k=17), 302: pick.choices(choices, k=8)}
    turns |= {303: turns[300], 304: turns[301] + [choices[1]], 305: turns[301][:16] + [choices[3]] * 3, 306: turns[300][:8]}
    rows = [(c, k if k else None, role or None, text or None, "x") for c, path in turns.items() for k, (role, text) in enumerate(path)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, path string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in turns], "conv_id bigint")
    found = jobs.conversation_beginnings(table, ids).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute_trie(turns)


def test_trie_of_odd_conversations(spark):
    schema = "conv_id bigint, turn int, role string, text string"
    assert prefix_trie(conversation_paths(spark.createDataFrame([], schema))).count() == 0
    # Made-up rows: no id, repeated turns, and turns without a number.
    rows = [(None, 1, "user", "a"), (None, 2, "user", "b"), (5, 1, "user", "a"), (5, 1, "user", "a"), (6, 1, "user", "b"), (6, None, "user", "a")]
    nodes = prefix_trie(conversation_paths(spark.createDataFrame(rows, schema)))
    assert sorted((r.depth, r.n_convs, r.conv_id, r.n_children) for r in nodes.collect()) == [(0, 3, 5, 1), (1, 3, 5, 2), (2, 1, 5, 0), (2, 2, 6, 0)]


# ---------------------------------------------------------------- shingle joins


def shingles(text):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))) if w else frozenset()


def brute_components(texts):
    sets, root = [shingles(t) for _, t in texts], list(range(len(texts)))
    for a, x in enumerate(sets):
        for b in range(a):
            if root[a] != root[b] and x and 100 * len(x & sets[b]) >= 85 * len(x | sets[b]):
                root = [root[b] if r == root[a] else r for r in root]
    least = {r: min((texts[k][0] for k in range(len(texts)) if root[k] == r and texts[k][0] is not None), default=None) for r in root}
    return sorted(((i, len(sets[k]), least[root[k]]) for k, (i, _) in enumerate(texts)), key=str)


def edited(pick, base, changes):
    w = base.split()
    for _ in range(changes):
        at = pick.randrange(len(w))
        w[at:at + pick.randint(0, 1)] = [f"new{pick.randrange(10 ** 6)}"] * pick.randint(0, 1)
    return " ".join(w)


def test_similar_documents_match_brute_force(spark, odd_texts):
    pick = random.Random(6)
    texts = [t for t in odd_texts if len(t[1] or "") < 60000]
    for n in (5, 8, 12, 20, 45, 90, 200, 400, 900):
        base = " ".join(f"W{pick.randrange(3000)}" for _ in range(n))
        texts += [(1000 * n + k, edited(pick, base, pick.randint(0, max(1, n // 25)))) for k in range(12)]
    expected = brute_components(texts)
    assert len({c for _, _, c in expected}) < len(expected) - 40
    for tile in (shingle_join.TILE_SHINGLES, 700):
        rows = shingle_join.similar_documents(documents(spark, texts), tile_shingles=tile).collect()
        assert sorted((tuple(r) for r in rows), key=str) == expected


def test_tiles_link_exactly_the_similar_sets():
    pick = random.Random(9)
    base = " ".join(f"w{k}" for k in range(60))
    texts = [edited(pick, base, pick.randint(0, 5)) for _ in range(150)] + ["w1 w2 w3 w4 w5", "w1 w2 w3 w4 w5 w6"]
    hashes, first = shingle_join.shingle_sets(pa.array(texts), 4)
    assert np.diff(first).tolist() == [len(shingles(t)) for t in texts]
    links = shingle_join.similar_in_tile(hashes, first, 85)
    group = list(range(len(texts)))
    for a, b in links:
        group = [group[a] if g == group[b] else g for g in group]
    expected = [c for _, _, c in sorted((i, n, c) for i, n, c in brute_components(list(enumerate(texts))))]
    assert [min(k for k in range(len(texts)) if group[k] == g) for g in group] == expected


def test_empty_tables_and_clashing_columns(spark):
    empty = documents(spark, [])
    assert shingle_join.similar_documents(empty).count() == periodic_runs.collapse_runs(empty).count() == 0
    one = documents(spark, {7: "some words"})
    for name in ("row", "keys", "root", "band", "runs", "n_shingles"):
        one = one.withColumn(name, F.lit("clash"))
    assert tuple(shingle_join.similar_documents(one).first()) == (7, 1, 7)
    assert periodic_runs.collapse_runs(one).first().text == "some words"
    assert len(words_of(*utf8(pa.array([], pa.string()))).starts) == len(periodic_runs.runs_of(words_of(*utf8(pa.array([None], pa.string())))))
