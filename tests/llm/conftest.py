"""Small tables of documents, among them odd ones."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, key string, number int, row long"


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def make(spark):
    """Documents from (id, text) pairs; the further columns clash with names used inside."""

    def build(*rows):
        return spark.createDataFrame([(i, t, None, f"s{(i or 0) % 2}", "k", 7, 8) for i, t in rows], SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd(make):
    """Nulls, empty and blank texts, a repeated row, a repeated id and a very long text."""
    long = " ".join(f"word{n}" for n in range(40_000))
    rows = [(1, "a b c"), (2, "a  b\tc"), (2, "a  b\tc"), (3, None), (4, ""), (None, "a b c"), (None, None)]
    return make(*rows, (5, long), (6, long + " end"), (7, "  \n "), (8, "é" * 30 + "\n" + "é" * 30), (8, "other"))
