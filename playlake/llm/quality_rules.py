"""Quality rules over whole texts, applied as a short-circuit cascade.

A document is dropped by the first rule that it breaks, so the order of the rules changes
only the work. Each rule counts what it needs from the text itself, and only for texts
that no earlier rule rejected. The time that takes and the share of documents rejected are
measured on a sample; the rules then run in the order of rejections per second.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.session import cut_lineage

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
SAMPLE_ROWS = 2000



def _without(text: Column, chars: str) -> Column:
    """The length of a text without these ASCII characters. Replacing them one by one works
    on bytes, which is faster than translating every character."""
    return F.length(reduce(lambda rest, char: F.replace(rest, F.lit(char), F.lit("")), chars, text))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _symbols(text: Column) -> Column:
    return 5 * (F.length(text) - _without(text, SYMBOLS)) > _without(text, BLANKS)


def _repeated_lines(text: Column) -> Column:
    # An array of one binds the lines to a name, so that the text is split once.
    return F.exists(F.array(_lines(text)), lambda lines: F.size(lines) > 2 * F.size(F.array_distinct(lines)))


def _long_words(text: Column) -> Column:
    return _without(text, BLANKS) > 40 * F.size(_words(text))


def _shouting(text: Column) -> Column:
    return 2 * F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) > _without(text, BLANKS)


def _exclamations(text: Column) -> Column:
    return 4 * (F.length(text) - _without(text, "!")) > _without(text, BLANKS)


Rule = Callable[[Column], Column]

#: Conditions on a text, never NULL, that reject its document.
RULES: dict[str, Rule] = {
    "symbols": _symbols,
    "repeated_lines": _repeated_lines,
    "word_length": _long_words,
    "shouting": _shouting,
    "exclamations": _exclamations,
}


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and counts of words, lines and repetition, for every row.

    Words end at blanks. ``word_chars`` are the characters in words, ``n_symbols`` those
    of ``SYMBOLS``, ``n_lines`` the lines with a word, ``n_dup_lines`` those that equal
    an earlier line, and ``n_repeat_words`` the words in windows of eight words found
    twice or more in the text. NULL counts as empty text, where all are 0.

    Windows are compared by 64-bit hashes. Only texts in which two are equal sort them;
    then equal ones are neighbours, and no window is compared with all others.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    split = texts.select(
        "doc_id", "text", _words(F.col("text")).alias("words"), _lines(F.col("text")).alias("lines"))
    hashed = split.withColumn("windows", F.expr(
        f"IF(size(words) < {WINDOW}, array(), "
        f"transform(sequence(1, size(words) - {WINDOW - 1}), i -> xxhash64(slice(words, i, {WINDOW}))))"))
    counted = hashed.select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"),
        _without(F.col("text"), BLANKS).cast("long").alias("word_chars"),
        (F.length("text") - _without(F.col("text"), SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("IF(size(array_distinct(windows)) = size(windows), array(), "
               "array_sort(transform(windows, (h, i) -> struct(h, i))))").alias("found"))
    again = counted.withColumn("again", F.expr(
        "array_sort(transform(filter(found, (w, i) -> w.h = get(found, i - 1).h OR w.h = get(found, i + 1).h), w -> w.i))"))
    words = F.expr(
        f"aggregate(again, struct(0L AS n, 0 AS until), (done, i) -> struct("
        f"done.n + i + {WINDOW} - greatest(i, done.until) AS n, i + {WINDOW} AS until), done -> done.n)")
    return again.withColumn("n_repeat_words", words).drop("found", "again")


def rule_order(docs: DataFrame, rules: dict[str, Rule], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules' names by falling rejections per second on about ``sample_rows`` documents.

    Every rule runs twice over the stored texts and the second run counts, as the first
    one compiles it."""
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    sample = cut_lineage(texts.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=1), "rule-sample")
    worth = {}
    for name, rule in rules.items():
        for _ in range(2):
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rule(F.col("text")))).first()[0]
            worth[name] = rejected / (time.perf_counter() - began)
    return sorted(worth, key=lambda name: (-worth[name], name))


def cascade(text: Column, rules: dict[str, Rule], order: list[str]) -> Column:
    """The name of the first rule in this order that the text breaks, or NULL. Later ones
    aren't run. A NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return reduce(lambda rest, name: F.when(rules[name](text), name).otherwise(rest), reversed(order),
                  F.lit(None).cast("string"))


def judged(docs: DataFrame, rules: dict[str, Rule] = RULES, settled: Column | None = None) -> DataFrame:
    """All rows and columns of ``docs`` with ``broken_rule``: the first rule in the cascade
    that the document's ``text`` breaks, NULL for a document to keep. A column of that name
    is replaced. No rule runs on rows where ``settled`` holds; theirs is NULL as well."""
    broken = cascade(F.col("text"), rules, rule_order(docs, rules))
    return docs.withColumn("broken_rule", broken if settled is None else F.when(~settled, broken))
