"""Conversations as training text: each turn marked, with a mask of what a model learns to say."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.chat_templates import Controls, compiled
from monthcast.llm.storage import stored

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = (
    "{% for message in messages %}<s>[INST]{{ message.role | escape }}[/INST]"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}</s>{% endfor %}")
#: How TEMPLATE's turns are read back.
TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.S)
#: Characters from which a conversation's text goes on in another row.
PART = 1 << 20

_FORMATTED = "conv_id long, part int, text string, loss array<struct<start:int,stop:int>>"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Any, ...]]:
    for batch in batches:
        for i in range(0, batch.num_rows, 1000):
            yield from zip(*(c.to_pylist() for c in batch.slice(i, 1000).columns), strict=True)


def _batches(rows: Iterator[tuple[Any, ...]], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about ``size`` characters of their third column."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += len(row[2]) + 200
        if total > size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)],
                                             schema=schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)],
                                         schema=schema)


def formatted(turns: DataFrame, template: str = TEMPLATE, controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """Render conversations of ``conv_id``, ``turn``, ``role`` and ``text`` with a template.

    Returns ``conv_id``, ``part``, ``text`` and ``loss``, the character ranges of
    ``text`` that lie in generation blocks.  A conversation has one row, or
    several, to be joined by ``part``, if it is very long.  Turns follow by
    ``turn``, equal ones by role and text; repeated rows stay; null roles and
    texts are empty.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        printed = compiled(template, Controls(controls))

        def rows() -> Iterator[tuple[Any, ...]]:
            for conv_id, own in groupby(_rows(batches), itemgetter(0)):
                messages = ({"role": role or "", "text": text or ""} for _, role, text in own)
                part, pieces, loss, size = 0, [], [], 0
                for text, generated in printed({"messages": messages}):
                    if size + len(text) > PART and pieces:
                        yield conv_id, part, "".join(pieces), loss
                        part, pieces, loss, size = part + 1, [], [], 0
                    pieces.append(text)
                    if generated and text:
                        loss.append({"start": size, "stop": size + len(text)})
                    size += len(text)
                yield conv_id, part, "".join(pieces), loss

        schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()),
                            ("loss", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))])
        yield from _batches(rows(), schema, 4 * PART)

    ordered = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(render, _FORMATTED)


def read_back(texts: DataFrame) -> DataFrame:
    """Digests of what ``formatted`` wrote with TEMPLATE, found from its text and mask alone.

    Returns per conversation ``n_turns``, ``turns_sha256`` (role, line feed,
    text, line feed of each turn), ``loss_chars`` and ``loss_sha256`` (the
    original text under the mask) and ``formatted_chars``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[Any, ...]]:
            for conv_id, parts in groupby(_rows(batches), itemgetter(0)):
                turns, loss = hashlib.sha256(), hashlib.sha256()
                n_turns = loss_chars = chars = 0
                rest: list[str] = []
                for _, text, ranges in parts:
                    chars += len(text)
                    for at in ranges:
                        said = Controls.unescape(text[at["start"]:at["stop"]])
                        loss.update(said.encode())
                        loss_chars += len(said)
                    rest.append(text)
                    if CONTROLS[1] not in text:
                        continue
                    whole, end = "".join(rest), 0
                    for turn in TURN.finditer(whole):
                        turns.update("".join(f"{Controls.unescape(x)}\n" for x in turn.groups()).encode())
                        n_turns, end = n_turns + 1, turn.end()
                    rest = [whole[end:]]
                yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
        schema = pa.schema([(n, pa.string() if "sha" in n else pa.int64()) for n in names])
        yield from _batches(rows(), schema, PART)

    ordered = texts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.select("conv_id", "text", "loss").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, store the result, and digest what is read back from it."""
    return read_back(stored(formatted(turns), "conversations"))
