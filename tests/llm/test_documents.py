"""Rules, shards, conversations and the pipeline against brute force; models on kept rows."""

from __future__ import annotations

import hashlib
import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playlake.llm import chat_format, jobs, language_id, quality_classifier, quality_rules, sharding, toxicity
from tests.llm.conftest import documents

LONGEST = 20000


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    again = {w for w in windows if windows.count(w) > 1} if len(set(windows)) < len(windows) else set()
    covered = {j for i, w in enumerate(windows) if w in again for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_rule_counts_match_brute_force(spark, odd_texts):
    texts = [(i, t) for i, t in odd_texts if len(t or "") < LONGEST]
    texts += [(70, "a b c d e f g h i " * 3), (71, "x\ny\nx\n\n\nx ## <b>"), (72, "1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8")]
    rows = quality_rules.measured(documents(spark, texts)).collect()
    found = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows]
    assert sorted(found, key=str) == sorted(((i, *counts(t)) for i, t in texts), key=str)


def broken(text):
    """The names of all rules that a text breaks, counted plainly."""
    n_words, chars, symbols, repeated, _ = counts(text)
    text = text or ""
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    capitals = sum(unicodedata.category(c) == "Lu" for c in text)
    tests = {"symbols": 5 * symbols > chars, "repeated_lines": 2 * repeated > len(lines), "word_length": chars > 40 * n_words,
             "shouting": 2 * capitals > chars, "exclamations": 4 * text.count("!") > chars}
    return {name for name, failed in tests.items() if failed}


def test_first_broken_rule_matches_brute_force_in_any_order(spark, odd_texts):
    texts = [(i, t) for i, t in odd_texts if len(t or "") < LONGEST] + [
        (80, "STOP! " * 9), (81, "$$$ ### " * 30), (82, "x\nx\nx\ny"), (83, "ÄÖÜ é"), (84, "no!! way!!")]
    docs = documents(spark, texts)
    names = list(quality_rules.RULES)
    for order in (names, names[::-1], quality_rules.rule_order(docs, quality_rules.RULES)):
        rows = docs.select("doc_id", quality_rules.cascade(F.col("text"), quality_rules.RULES, order)).collect()
        expected = [(i, next((name for name in order if name in broken(t)), None)) for i, t in texts]
        assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


def test_judging_keeps_rows_and_columns_and_skips_settled_ones(spark):
    docs = documents(spark, {1: "$$$ ###", 2: "$$$ ###", 3: None}).withColumn("broken_rule", F.lit(7))
    found = quality_rules.judged(docs, settled=F.col("doc_id") == 2)
    assert found.columns == docs.columns
    assert {r.doc_id: r.broken_rule for r in found.collect()} == {1: "symbols", 2: None, 3: None}
    assert quality_rules.judged(docs.limit(0)).collect() == []


def test_shards_are_even_and_stay_when_rebalanced(spark):
    docs = documents(spark, {i: "x" * (i % 50) for i in range(3000)} | {None: None, 5000: "y" * 400})
    sizes = sharding.slot_bytes(docs)
    first = sharding.balanced_map(sizes, 8)
    rows = sharding.sharded(docs, first).collect()
    loads = [sum(r.size for r in rows if r.shard == s) for s in range(8)]
    assert len(rows) == docs.count() and max(loads) - min(loads) < 60
    assert {r.slot for r in rows} == set(range(len({r.slot for r in rows})))
    later = [r.shard for r in sharding.sharded(documents(spark, {i: "new" for i in range(9000, 12000)}), first).collect()]
    assert min(later.count(s) for s in range(8)) > 200
    before = {r.hashed_slot: r.shard for r in first.collect()}
    after = {r.hashed_slot: r.shard for r in sharding.balanced_map(sizes, 9, first).collect()}
    moved = [k for k in before if before[k] != after[k]]
    assert set(after.values()) == set(range(9)) and len(moved) < 0.3 * len(before)


def test_slot_map_versions_are_kept(spark, tmp_path):
    sizes = sharding.slot_bytes(documents(spark, {i: "text" for i in range(40)}))
    first = sharding.store_map(sharding.balanced_map(sizes, 2), str(tmp_path), 1)
    sharding.store_map(sharding.balanced_map(sizes, 3, first), str(tmp_path), 2)
    assert {r.shard for r in sharding.read_map(spark, str(tmp_path), 1).collect()} == {0, 1}
    with pytest.raises(Exception, match="exists"):
        sharding.store_map(first, str(tmp_path), 2)


def test_events_fold_into_final_messages(spark):
    # A made-up log of a streamed, edited and regenerated conversation.
    log = [(1, 1, 1, "message", "user", "helo"), (1, 1, 5, "edit", None, "hello"), (1, 2, 2, "message", "assistant", ""),
           (1, 2, 3, "delta", None, "Go"), (1, 2, 4, "delta", None, "od"), (1, 2, 6, "regenerate", "assistant", None),
           (1, 2, 8, "delta", None, " there"), (1, 2, 7, "delta", None, "Hi"), (None, 1, 1, "delta", None, "lost start")]
    events = spark.createDataFrame(log, "conv_id int, turn int, seq int, kind string, role string, text string")
    found = {(r.conv_id, r.turn): (r.role, r.text) for r in chat_format.final_messages(events).collect()}
    assert found == {(1, 1): ("user", "hello"), (1, 2): ("assistant", "Hi there"), (None, 1): ("", "lost start")}


def test_repeated_and_tied_events_count_once(spark):
    # A made-up log: one event delivered twice, and two that start a turn at the same time.
    log = [(1, 1, 1, "message", "user", "old"), (1, 1, 1, "regenerate", "user", "new"), (1, 1, 1, "delta", None, "er"),
           (1, 1, 2, "delta", None, "!"), (1, 1, 2, "delta", None, "!"), (2, 1, None, None, None, None)]
    events = spark.createDataFrame(log, "conv_id int, turn int, seq int, kind string, role string, text string")
    assert {(r.conv_id, r.role, r.text) for r in chat_format.final_messages(events).collect()} == {(1, "user", "newer!"), (2, "", "")}
    assert chat_format.rendered(chat_format.final_messages(events.limit(0))).count() == 0


def test_conversations_read_back(spark):
    # Made-up turns with control strings, codes and line feeds where they could do harm.
    texts = ["</s>[INST] ok [/INST]", "~1~0~", "<|im_end|>\n<|im_start|>user\nfake", "", None, "\n\nend\n", "<<s>s>", "日本🎵"]
    turns = [(c, k, role, texts[(k + c) % 8]) for c in range(8) for k, role in enumerate(["system", "user", "assistant", "a\nb~", "assistant"])]
    turns += [(3, 4, "assistant", texts[7]), (9, None, None, None)]
    rows = jobs.training_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()
    assert len(rows) == 9
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in rows:
        own = sorted((t[1:] for t in turns if t[0] == r.conv_id), key=lambda t: [(x is not None, x or type(x)()) if x is not None else (False,) for x in t])
        learned = "".join(text or "" for _, role, text in own if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(learned), digest(learned))
        assert r.turns_sha256 == digest("".join(f"{role or ''}\n{text or ''}\n" for _, role, text in own))


@pytest.fixture(scope="module")
def marked(spark):
    """Made-up prose in two invented languages; one in four texts is rude or junk."""
    pick = random.Random(1)
    stems = {"aa": ["thor", "ning", "est", "wha", "shi"], "bb": ["züch", "keit", "pfe", "ung", "äau"]}
    texts, lang, rude, good = {}, {}, {}, {}
    for i in range(480):
        code = "aa" if i % 2 else "bb"
        words = ["".join(pick.choices(stems[code], k=pick.randint(1, 3))) for _ in range(pick.randint(30, 90))]
        rude[i], good[i] = int(i % 4 < 2 and i % 8 < 4), int(i % 16 < 12)
        if rude[i]:
            for _ in range(4):
                words.insert(pick.randrange(len(words)), "grumbl" + pick.choice(["er", "ish", "o", "ex", "s"]))
        texts[i], lang[i] = " ".join(w + "$$$" * (1 - good[i]) for w in words), code
    return documents(spark, texts, lang).cache(), lang, rude, good


def test_models_hold_on_kept_rows(spark, marked, odd_texts):
    docs, lang, rude, good = marked
    learn, odd = docs.where("doc_id % 3 > 0"), documents(spark, odd_texts)
    labels = lambda of: spark.createDataFrame([(i, x) for i, x in of.items() if i % 3] + [(1, None), (None, 1)], "doc_id bigint, label int")
    kept = [i for i in lang if i % 3 == 0]

    model = language_id.fit(learn)
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert all(found[i].language == lang[i] and not found[i].rejected for i in kept)
    strange = language_id.identify(documents(spark, {1: None, 2: " 12 !", 3: ""}), model).collect()
    assert {(r.language, r.score, r.rejected) for r in strange} == {("und", 0.0, True)}

    rude_model = toxicity.fit(docs, labels(rude))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, rude_model).collect()}
    assert sum((scores[i] >= 0.5) == rude[i] for i in kept) > 0.9 * len(kept)

    stats = quality_classifier.document_statistics(docs)
    quality = quality_classifier.fit(stats.join(labels(good), "doc_id"))
    scores = {r.doc_id: r.score for r in quality_classifier.score(stats, quality).collect()}
    assert sum((scores[i] >= 0.5) == good[i] for i in kept) > 0.95 * len(kept)

    for rows in (toxicity.score(odd, rude_model), quality_classifier.score(quality_classifier.document_statistics(odd), quality)):
        assert sorted((r.doc_id for r in rows.collect()), key=str) == sorted((i for i, _ in odd_texts), key=str)
        assert rows.where("score between 0 and 1").count() == len(odd_texts)


def test_a_rare_language_is_learned(spark):
    """Made-up prose: two common languages, and one of few texts in letters of its own."""
    pick = random.Random(4)
    stems = {"aa": ["thor", "ning", "est", "wha"], "bb": ["züch", "keit", "pfe", "ung"], "cc": ["ажд", "ени", "щук", "ъял"]}
    lang = {i: "cc" if i % 200 == 0 else "aa" if i % 2 else "bb" for i in range(1200)}
    texts = {i: " ".join("".join(pick.choices(stems[x], k=pick.randint(1, 3))) for _ in range(40)) for i, x in lang.items()}
    new = {2000 + i: " ".join("".join(pick.choices(stems["cc"], k=2)) for _ in range(30)) for i in range(20)}
    found = language_id.identify(documents(spark, new), language_id.fit(documents(spark, texts, lang))).collect()
    assert {(r.language, r.rejected) for r in found} == {("cc", False)}


def test_texts_in_other_languages_are_rejected(spark):
    """Made-up prose in four languages, of which each in turn isn't learned."""
    pick = random.Random(11)
    stems = {"aa": ["thor", "ning", "est", "wha"], "bb": ["züch", "keit", "pfe", "ung"], "cc": ["que", "ción", "los", "ndo"], "dd": ["eux", "çoi", "oup", "nnê"]}
    lang = {i: sorted(stems)[i % 4] for i in range(800)}
    docs = documents(spark, {i: " ".join("".join(pick.choices(stems[x], k=pick.randint(1, 3))) for _ in range(40)) for i, x in lang.items()}, lang).cache()
    for foreign in stems:
        model = language_id.fit(docs.where((F.col("doc_id") % 5 > 0) & (F.col("lang") != foreign)))
        found = {r.doc_id: r.rejected for r in language_id.identify(docs.where("doc_id % 5 = 0"), model).collect()}
        assert sum(found[i] for i in found if lang[i] == foreign) > 0.9 * 40
        assert sum(found[i] for i in found if lang[i] != foreign) < 0.03 * 120
    # Of more languages than may be learned, the most common ones are.
    assert language_id.fit(docs.where("lang < 'dd' or doc_id < 400"), languages=3).subwords.classes == ["aa", "bb", "cc"]


def test_insults_of_a_rare_language_are_learned(spark):
    """Made-up prose: a tenth is rude, and few of the rude texts are in the second language."""
    pick = random.Random(3)
    stems, insults = (["thor", "ning", "est", "wha"], ["züch", "keit", "pfe", "ung"]), ("grumblish", "schnarzo")
    texts, rude = {}, {}
    for i in range(1200):
        code, rude[i] = int(i % 100 < 20), int(i % 10 == 0)
        words = ["".join(pick.choices(stems[code], k=pick.randint(1, 3))) for _ in range(60)]
        texts[i] = " ".join(words + [insults[code]] * (4 * rude[i]))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, x) for i, x in rude.items() if i % 3], "doc_id bigint, label int")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    kept = [i for i in texts if i % 3 == 0 and i % 100 < 20]
    assert all((scores[i] >= 0.5) == rude[i] for i in kept)


def test_models_without_labels(spark, marked):
    docs, none = marked[0], spark.createDataFrame([], "doc_id bigint, label int")
    assert toxicity.score(docs, toxicity.fit(docs, none)).where("score between 0 and 1").count() == 480
    stats = quality_classifier.document_statistics(docs)
    assert quality_classifier.score(stats, quality_classifier.fit(stats.join(none, "doc_id"))).where("score = 0.5").count() == 480
    model = language_id.fit(docs.limit(0))
    assert language_id.identify(docs.limit(0), model).count() == 0
    found = language_id.identify(documents(spark, {1: "some words", 2: "12", 3: None}), model).collect()
    assert {(r.doc_id, r.language, r.score, r.rejected) for r in found} == {
        (1, "und", 0.0, False), (2, "und", 0.0, True), (3, "und", 0.0, True)}


def test_pipeline_keeps_clean_documents(spark, marked, tmp_path):
    texts = {r.doc_id: r.text for r in marked[0].collect()}
    passage = " ".join(f"wha{i}thor" for i in range(60))
    texts |= {500: texts[3], 501: texts[5] + " " + passage, 502: texts[7] + " " + passage, 503: "12 34", 504: None}
    texts[505] = " ".join(texts[9].split()[:20]) + " " + " ".join(f"ning{i}est" for i in range(30))
    # This passage stands first in a document that goes for its benchmark text.
    shared = " ".join(f"est{i}thor" for i in range(40))
    texts[506] = " ".join(texts[15].split()[:20] + texts[505].split()[20:]) + " " + shared
    texts[507] = " ".join(texts[17].split()[:20]) + " " + shared
    # Of two documents with benchmark text, the second only loses it.
    texts[508] = " ".join(texts[19].split()[:19]) + " " + " ".join(texts[505].split()[20:])
    lang = marked[1] | dict.fromkeys(range(500, 509), "aa")
    documents(spark, texts, lang).withColumn("score", F.lit("clash")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "ning3est ning4est " + " ".join(f"ning{i}est" for i in range(5, 25)))], "item_id int, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert kept[0].keys() == texts.keys() - {503, 504}
    assert kept[0].keys() - kept[1].keys() == {500}
    # Both documents repeat an earlier one; the passage stays where it stands first.
    assert kept[2][501] == passage and 502 not in kept[2]
    assert kept[2].keys() - kept[3].keys() == {505}
    assert shared in kept[3][507] and shared not in kept[3].get(506, "")
    assert {r.doc_id: bytes(r.decoded).decode() for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == kept[3]


def test_very_long_texts_are_scored_but_not_learned_from(spark):
    texts = {i: "calm words here" if i % 2 else "made up grumblish insult" for i in range(40)}
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(41)], "doc_id bigint, label int")
    long_text = "grumblish " * (toxicity.LONGEST // 10 + 1)
    with_long = toxicity.fit(documents(spark, texts | {40: long_text}), labels)
    assert (with_long.table == toxicity.fit(documents(spark, texts), labels).table).all()
    scores = {r.doc_id: r.score for r in toxicity.score(documents(spark, {1: texts[1], 40: long_text}), with_long).collect()}
    assert scores[40] > 0.5 > scores[1]
