"""Rows that many of these tests share."""

from __future__ import annotations

import random

import pytest


@pytest.fixture()
def make_docs(spark):
    """A documents table from (doc_id, text) pairs."""
    def make(rows):
        return spark.createDataFrame(rows, "doc_id long, text string")

    return make


@pytest.fixture()
def sentence():
    """Made-up text of a number of words, the same for the same seed."""
    def make(seed: int, words: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(words))

    return make
