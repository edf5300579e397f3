"""Small corpora that the tests build."""

from __future__ import annotations

import random

import pytest

TEXT = "doc_id long, text string, lang string, source string"


def prose(rng: random.Random, words: int) -> str:
    """Invented words with some punctuation, so that texts share little."""
    some = ["".join(rng.choice("abcdefghiklmnoprstuvwéü") for _ in range(rng.randint(2, 9))) for _ in range(words)]
    return " ".join(w + rng.choice(["", "", "", ",", ".", ".\n"]) for w in some)


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, one word, odd spacing, a long run, and a very long text."""
    return [None, "", " \n\t ", "word", "a  b", " a\n\nb  c", "..,", "x" * 30_000, "7 " * 9_000, "日本 語", "<|endoftext|> it's", prose(random.Random(1), 20_000)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts twice, a null id, and a column that operators use themselves."""
    rows = [(k % len(odd_texts), t, None, "s") for k, t in enumerate(odd_texts * 2)] + [(None, "no id here", "en", None)]
    return spark.createDataFrame(rows, TEXT).selectExpr("*", "'x' as component_id", "1 as bands", "2 as key")
