"""Turn documents into fill-in-the-middle examples.

A text is cut into prefix, middle and suffix at line ends, and written with the
middle last, so that a model that reads from left to right learns to fill a gap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.llm.byte_marks import Marks, as_words, equal_bytes, first_bytes
from monthcast.llm.words import blocks, text_bytes

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_LINE_FEED = 10
_OUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def _draws(seed: int) -> list[Column]:
    """Four numbers below 2**32 per document that depend on its id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i + 1}") for i in range(4)]


def _cut(text: np.ndarray, bounds: np.ndarray, draw1: np.ndarray, draw2: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per text: its number of lines, the two cuts as byte positions, and the characters before and between them."""
    words = as_words(text)
    ends, chars = Marks(equal_bytes(words, _LINE_FEED)), Marks(first_bytes(words))
    start, stop = bounds[:-1], bounds[1:]
    known = ends.count(start)
    feeds = ends.count(stop) - known
    open_end = (stop > start) & (text[np.maximum(stop, 1) - 1] != _LINE_FEED) if len(text) else np.zeros(len(start), bool)
    n = feeds + open_end
    one, two = draw1 % (n + 1), draw2 % (n + 1)

    def after(lines: np.ndarray) -> np.ndarray:
        found = (lines > 0) & (lines <= feeds)
        cut = np.where(lines > 0, stop, start)
        cut[found] = ends.find((known + lines - 1)[found]) + 1
        return cut

    first, second = after(np.minimum(one, two)), after(np.maximum(one, two))
    at_first = chars.count(first)
    return n, first, second, at_first - chars.count(start), chars.count(second) - at_first


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Rewrite texts for filling in the middle.

    A line ends after its line feed or with the text.  The prefix and the middle
    each end after a number of lines drawn from ``doc_id`` and ``seed``; the
    suffix is the rest, and each part may be empty.  ``percent`` of the documents
    are rewritten, ``suffix_first_percent`` of these with the suffix first
    (``form`` spm) and the others with the prefix first (psm).  An empty or null
    text, and one that holds one of the three marks itself, stays as it is (plain).

    Returns ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``, one row for every row of
    ``docs``.  A null doc_id draws like an empty one; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    draw3, draw4 = _draws(seed)[2:]
    plain = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE) | (draw3 % 100 >= percent)
    form = F.when(plain, "plain").when(draw4 % 100 < suffix_first_percent, "spm").otherwise("psm")
    marks = {name: mark.encode() for name, mark in (("p", PREFIX), ("s", SUFFIX), ("m", MIDDLE))}

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            one, two = batch.column(3).to_numpy(), batch.column(4).to_numpy()
            for i, j in blocks(bounds):
                own = bounds[i:j + 1] - bounds[i]
                block = data[bounds[i]:bounds[j]]
                n, first, second, prefix_chars, middle_chars = _cut(block, own, one[i:j], two[i:j])
                forms = batch.column(2).slice(i, j - i)
                parts, view = [], block.tobytes()
                for form, a, b, c, d in zip(forms.to_pylist(), own[:-1].tolist(), first.tolist(), second.tolist(),
                                            own[1:].tolist(), strict=True):
                    if form == "plain":
                        parts.append(view[a:d])
                    else:
                        part = {"p": view[a:b], "m": view[b:c], "s": view[c:d]}
                        parts.append(b"".join(marks[name] + part[name] for name in form))
                as_is = np.array([form == "plain" for form in forms.to_pylist()], dtype=bool)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(i, j - i), pa.array(n, pa.int64()), forms,
                    pa.array(prefix_chars, pa.int64(), mask=as_is), pa.array(middle_chars, pa.int64(), mask=as_is),
                    pa.array(parts, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", form.alias("form"), *_draws(seed)[:2])
    return rows.mapInArrow(rewrite, _OUT)


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of."""
    head, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)

    def opened(second: str) -> tuple[Column, Column]:
        """The part after the mark at the start of ``head``, and the part after the mark ``second``."""
        return F.substr(F.substring_index(head, second, 1), F.lit(1 + len(PREFIX))), F.substring_index(head, second, -1)

    prefix, suffix = opened(SUFFIX)
    late_suffix, late_prefix = opened(PREFIX)
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(late_prefix, middle, late_suffix)).otherwise(output))
