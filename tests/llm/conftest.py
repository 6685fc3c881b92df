"""Small document tables with odd rows, shared by the tests of this folder."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts: dict | list, lang=None):
    """A documents table from texts by id, or from (id, text) pairs that may repeat ids."""
    pairs = list(texts.items()) if isinstance(texts, dict) else texts
    rows = [(i, t, (lang or {}).get(i), None if i is None or i % 3 else "a", None if t is None else len(t))
            for i, t in pairs]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple]:
    """Made-up texts: NULL, empty, blank, tiny, repeated, near-equal and very long ones."""
    pick = random.Random(5)
    vocabulary = ["the", "of", "Zeta", "naïve", "straße", "x", "日本語", "end.", "a-b", "I'm", "1984", "🎵", "w" * 40]
    prose = lambda n: " ".join(pick.choice(vocabulary) + str(pick.randrange(60)) for _ in range(n))
    shared, base = prose(45), prose(120)
    texts = [None, "", " \t\n", "one", "one two", "one two three", " ", "a\x0bb\x0cc  d\r\ne", prose(19), prose(20)]
    texts += [base, base, base + " tail", base.replace("the", "THE", 1), prose(30) + "\n" + shared + "\n" + prose(30),
              shared + " " + prose(5), prose(7) + "  " + shared, "go " * 70, "w" * 70000, prose(9000)]
    return [*enumerate(texts, 1), (None, shared), (None, None), (4, "one"), (10, base)]
