"""How conversations share their beginnings, as a tree with a node per distinct sequence of first turns.

Every task keeps its conversations in a compacted trie (see ``fast_trie``) and
hands on one row per node, however many conversations pass through it, so a
beginning that most of them share costs a row per task.  Sums over subtrees need
no walk from depth to depth: each node belongs to its smallest conversation, and a
conversation adds the total of the nodes it owns to those above them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.llm.fast_trie import HASH, WEIGHT, WIDTH, FastTrie
from monthcast.llm.storage import stored

#: Nodes that a task's trie holds before it is handed on and begun anew.
NODES_AT_ONCE = 200_000
#: Rows of the batches that Python tasks return.
_ROWS = 10_000


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, bytes))
        if len(held) == _ROWS or size > 1 << 22:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema=schema)


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One ``path`` per ``conv_id``: for each of its turns a digest of all turns so far and the bytes of its text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    own = F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role), role, text).cast("binary"), 256))
    ordered = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", own.alias("own"), F.octet_length(text).alias("bytes")).repartition(
        "conv_id").sortWithinPartitions("conv_id", "turn", "own")
    schema = pa.schema([("conv_id", pa.int64()), ("path", pa.binary())])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def paths() -> Iterator[tuple[int, bytes]]:
            for conv_id, said in groupby(_rows(batches), itemgetter(0)):
                so_far, path = b"", bytearray()
                for _, own, size in said:
                    so_far = hashlib.blake2b(so_far + own, digest_size=HASH).digest()
                    path += so_far + size.to_bytes(WEIGHT, "big")
                yield conv_id, bytes(path)

        yield from _batches(paths(), schema)

    return ordered.select("conv_id", "own", "bytes").mapInArrow(chain, "conv_id long, path binary")


def _nodes(paths: DataFrame) -> DataFrame:
    """One row per distinct beginning: ``key``, ``above`` (key of one turn less), ``depth``, ``n_convs`` and smallest ``conv_id``."""
    schema = pa.schema([("key", pa.binary()), ("above", pa.binary()), ("depth", pa.int64()), ("n_convs", pa.int64()),
                        ("conv_id", pa.int64())])

    def insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = FastTrie()
        for batch in batches:
            alike: dict[bytes, tuple[int, int]] = {}
            for conv_id, path in _rows(iter([batch])):
                members, smallest = alike.get(path, (0, conv_id))
                alike[path] = members + 1, min(smallest, conv_id)
            for path, (members, smallest) in alike.items():
                trie.insert(path, members, smallest)
            if len(trie) > NODES_AT_ONCE:
                yield from _batches(trie.expanded(), schema)
                trie = FastTrie()
        yield from _batches(trie.expanded(), schema)

    partial = paths.mapInArrow(insert, "key binary, above binary, depth long, n_convs long, conv_id long")
    return partial.groupBy("key").agg(F.min("above").alias("above"), F.min("depth").alias("depth"),
                                      F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))


def _key(path: Column, depth: Column) -> Column:
    """The part of a path that stands for its first ``depth`` turns."""
    return F.when(depth > 0, F.substr(path, 1 + WIDTH * (depth - 1), F.lit(WIDTH))).otherwise(F.lit(b""))


def _ends(paths: DataFrame) -> DataFrame:
    """Per ``key``, a digest of the sorted ids of the conversations that end there.

    The digest is defined over one sequence, so one task reads a key's ids; it
    takes them as a stream and holds none of them.
    """
    schema = pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ends() -> Iterator[tuple[bytes, str]]:
            for key, ids in groupby(_rows(batches), itemgetter(0)):
                whole = hashlib.sha256(next(ids)[1].encode())
                for _, conv_id in ids:
                    whole.update(f",{conv_id}".encode())
                yield key, whole.hexdigest()

        yield from _batches(ends(), schema)

    last = paths.select(_key(F.col("path"), F.floor(F.octet_length("path") / WIDTH)).alias("key"), "conv_id")
    return last.repartition("key").sortWithinPartitions("key", "conv_id").select(
        "key", F.col("conv_id").cast("string")).mapInArrow(digest, "key binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of beginnings of conversations given by ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns follow by ``turn``, null first, equal ones in a fixed order that depends
    on role and text.  Null roles and texts are empty; repeated rows stay; rows
    without a ``conv_id`` are left out, and other columns ignored.
    ``conversations`` may list further ids in ``conv_id``; those without turns end
    at the root.  Without any conversation there is no node.

    Returns one row per distinct sequence of first turns: ``conv_id`` (smallest of
    its members, the conversations that begin with it), ``depth`` (turns),
    ``parent_conv_id`` (that of one turn less, null at the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes below, itself included),
    ``saved_tokens`` (bytes of text that need not be read again below when shared
    turns are read once) and ``ends_sha256`` (digest of the comma-joined ids of
    conversations that end here).
    """
    paths = conversation_paths(turns)
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        silent = ids.join(turns.select(F.col("conv_id").cast("long")), "conv_id", "left_anti")
        paths = paths.unionByName(silent.withColumn("path", F.lit(b"")))
    paths = stored(paths, "conversation-paths")
    nodes = stored(_nodes(paths), "conversation-nodes")

    parents = nodes.where("depth > 0").groupBy(F.col("above").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(parents, "key", "left").fillna(0, "n_children")
    weight = F.when(F.col("depth") > 0, F.conv(F.hex(F.substr(F.col("key"), F.lit(HASH + 1))), 16, 10).cast("long")).otherwise(0)
    owned = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    nodes = stored(nodes.select(
        "*", F.sum((F.col("n_convs") - 1) * weight).over(owned).alias("saved"),
        F.first((F.col("n_children") == 0).cast("long")).over(owned).alias("leaves")), "conversation-nodes")

    # What each conversation owns in all counts for every node above the first one it owns.
    top = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("saved").alias("saved"), F.max("leaves").alias("leaves"))
    above = top.where("top > 0 and (saved > 0 or leaves > 0)").join(paths, "conv_id").select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("top") - 1)).alias("depth"), "path", "saved", "leaves").groupBy(
        _key(F.col("path"), F.col("depth")).alias("key")).agg(
        F.sum("saved").alias("saved_above"), F.sum("leaves").alias("leaves_above"))

    parent = nodes.select(F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    none = hashlib.sha256().hexdigest()
    return nodes.join(above, "key", "left").join(_ends(paths), "key", "left").join(parent, "above", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("leaves") + F.coalesce("leaves_above", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("saved_above", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"))
