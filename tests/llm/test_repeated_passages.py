"""Removal of repeated passages against plain versions, on small invented texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from monthcast.llm import repeated_passages
from monthcast.llm.repeated_passages import without_repeated_passages
from monthcast.llm.run_length_index import BETWEEN, RunLengthIndex


@pytest.mark.parametrize("seed", range(40))
def test_index_finds_the_smallest_label_of_every_string(seed):
    rng = random.Random(seed)
    length, letters = rng.choice([8, 11, 50]), b"ab" if seed % 2 else b"abcd"
    invented = lambda most: bytes(rng.choice(letters) for _ in range(rng.randrange(most)))
    shared = [invented(70) for _ in range(4)]
    texts = [rng.choice(shared) + invented(9) + rng.choice(shared) for _ in range(rng.randrange(1, 9))]
    labels = [rng.randrange(100) for _ in texts]
    others = [*texts, b"", *[rng.choice(shared) + invented(9) + b"z" * rng.randrange(2) + rng.choice(shared) for _ in range(5)]]
    index = RunLengthIndex(np.frombuffer(b"".join(t + bytes([BETWEEN]) for t in texts), np.uint8), np.array(labels), length)
    stops = np.cumsum([len(t) for t in others])
    found = index.smallest_labels(np.frombuffer(b"".join(others), np.uint8), stops - [len(t) for t in others], stops)
    wanted = [min((n for t, n in zip(texts, labels, strict=True) if text[i:i + length] in t), default=-1)
              if i + length <= len(text) else -1 for text in others for i in range(len(text))]
    assert found.tolist() == wanted


def expected(texts, length):
    """By definition: look every string up in all documents with smaller ids."""
    first = {}
    for i, text in sorted(texts.items()):
        for at in range(len(text) - length + 1):
            first.setdefault(text[at:at + length], i)
    for i, text in texts.items():
        gone = [False] * len(text)
        for at in range(len(text) - length + 1):
            if first[text[at:at + length]] < i:
                gone[at:at + length] = [True] * length
        runs = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        yield i, len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone, strict=True) if not g)


@pytest.fixture
def rows_at_once(spark, request):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, request.param)
    yield
    spark.conf.set(setting, before)


@pytest.mark.parametrize(("length", "index_bytes", "crowd", "rows_at_once"),
                         [(50, 1 << 19, 1000, 10_000), (50, 300, 4, 3), (28, 1 << 19, 1, 1), (50, 1 << 19, 10, 10_000)],
                         indirect=["rows_at_once"])
def test_passages_match_their_definition(spark, monkeypatch, rows_at_once, length, index_bytes, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    monkeypatch.setattr(repeated_passages, "INDEX_BYTES", index_bytes)
    rng = random.Random(length)
    invented = lambda n: "".join(rng.choice("abcdefghij é") for _ in range(n))
    passages = [invented(n) for n in (27, 28, 49, 50, 51, 90, 400)]
    texts = [None, "", "a" * 49, "a" * 500, "b" + "a" * 300, "ab" * 200, "x" + "ab" * 150, passages[6], passages[6]]
    texts += [invented(rng.randrange(30)) + rng.choice(passages) + invented(rng.randrange(60)) + rng.choice(passages)[rng.randrange(9):]
              for _ in range(80)]
    ids = rng.sample(range(1000), len(texts))
    rows = [(i, t, "own", 1) for i, t in zip(ids, texts, strict=True)]
    schema = "doc_id long, text string, anchor string, start int"
    docs = spark.createDataFrame([*rows, rows[-1], (None, passages[6], "own", 1)], schema)
    wanted = list(expected({i: (t or "").encode() for i, t, *_ in rows}, length))
    wanted += [wanted[-1], (None, len(passages[6].encode()), 0, 0, passages[6].encode())]
    order = lambda r: (r[0] is None, r[0] or 0)
    got = [(*r[:4], bytes(r[4])) for r in without_repeated_passages(docs, length).collect()]
    assert sorted(got, key=order) == sorted(wanted, key=order)


def test_no_documents(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
