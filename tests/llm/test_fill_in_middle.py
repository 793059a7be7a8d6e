"""Fill-in-the-middle examples against a plain version, on small invented texts."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthcast.llm.byte_marks import Marks, as_words, equal_bytes, first_bytes
from monthcast.llm.fill_in_middle import fill_in_middle, restored

# Invented texts: none, no line feed, only line feeds, wide characters, marks inside, a long one.
TEXTS = [None, "", "\n", "\n\n\n", "one line", "one\ntwo", "one\ntwo\n", "ñ日\n本\n\n語🎉\nx", "has <P> inside\nx", "a<S>", "<M>",
         "ends with <\nS>\n<\nP", "line\n" * 3000, *[f"a{i}\n" * (i % 7) + "é" * (i % 3) for i in range(60)]]


@pytest.mark.parametrize("text", ["", "\n", "no end", "日本\n語\n\n🎉" * 9, "\n" * 40])
def test_marks_count_and_find_bytes(text):
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    words = as_words(data)
    for marks, wanted in ((equal_bytes(words, 10), data == 10), (first_bytes(words), (data & 0xC0) != 0x80)):
        own = Marks(marks)
        assert own.count(np.arange(len(data) + 1)).tolist() == [int(wanted[:i].sum()) for i in range(len(data) + 1)]
        assert own.find(np.arange(wanted.sum())).tolist() == np.flatnonzero(wanted).tolist()


def expected(doc_id, text, percent, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text) or three % 100 >= percent:
        return len(lines), "plain", None, None, text, text
    if four % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


@pytest.mark.parametrize(("percent", "suffix_first"), [(100, 50), (60, 0), (100, 100)])
def test_examples_match_a_plain_version(spark, percent, suffix_first):
    rows = [(None if i == 4 else i, t, "own", 0) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows + rows[5:7], "doc_id long, text string, form string, n int")
    got = fill_in_middle(docs, percent=percent, suffix_first_percent=suffix_first).withColumn(
        "text", restored(F.col("output"), F.col("form"))).collect()
    wanted = [(i, *expected(i, t, percent, suffix_first)) for i, t, *_ in rows + rows[5:7]]
    order = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, got), key=order) == sorted(wanted, key=order)
    assert fill_in_middle(docs.limit(0)).count() == 0
