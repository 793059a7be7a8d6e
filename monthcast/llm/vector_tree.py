"""Nearest neighbours in Euclidean distance through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then stored under its
leaf.  A query visits leaves best bin first: a priority queue holds the branches
not yet taken by their distance.  How many vectors' worth of leaves it visits
is calibrated: some queries are answered exactly over all vectors, and visits
widen until enough of their true neighbours lie in the visited leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.llm.storage import stored

#: Vectors that the tree is fitted on, at most about.
SAMPLE = 50_000
BRANCHES = 8
#: Sampled vectors under which a node stays a leaf.
LEAF = 512
#: Queries that calibrate how many leaves are visited, at most about.
CALIBRATION = 64
#: Share of true neighbours that the visited leaves must hold for these queries.
RECALL = 0.97
#: Vectors, and queries, that one task holds at once: neighbouring leaves share a shelf, and a fuller leaf has several.
SHELF = 20_000
#: Distances computed at once.
BLOCK = 250_000


@dataclass
class Node:
    centres: np.ndarray
    children: list[Node | int] = field(default_factory=list)


def _split(points: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Centres of at most BRANCHES clusters, and each point's cluster."""
    centres = points[rng.choice(len(points), min(BRANCHES, len(points)), replace=False)]
    own = np.zeros(len(points), dtype=int)
    for _ in range(8):
        own = _nearest(points, centres)
        centres = np.stack([points[own == c].mean(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))])
    return centres, _nearest(points, centres)


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres ** 2).sum(axis=1) - 2 * points @ centres.T


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _squares(points, centres).argmin(axis=1)


class Tree:
    """A k-means tree whose leaves are numbered from 0."""

    def __init__(self, points: np.ndarray, seed: int = 3):
        self.leaves = 0
        self.root = self._grown(points, np.random.default_rng(seed))

    def _grown(self, points: np.ndarray, rng: np.random.Generator) -> Node | int:
        if len(points) > LEAF:
            centres, own = _split(points, rng)
            used = np.unique(own)
            if len(used) > 1:
                return Node(centres[used], [self._grown(points[own == c], rng) for c in used])
        self.leaves += 1
        return self.leaves - 1

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf under which each point is stored."""
        out = np.zeros(len(points), dtype=np.int64)
        waiting = [(self.root, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            if isinstance(node, int):
                out[rows] = node
            elif len(rows):
                own = _nearest(points[rows], node.centres)
                waiting += [(child, rows[own == i]) for i, child in enumerate(node.children)]
        return out

    def best_bins(self, point: np.ndarray) -> Iterator[int]:
        """All leaves, the most promising first."""
        count = 0
        queue = [(0.0, count, self.root)]
        while queue:
            far, _, node = heapq.heappop(queue)
            while not isinstance(node, int):
                distances = _squares(point[None], node.centres)[0]
                order = distances.argsort()
                for i in order[1:]:
                    count += 1
                    # A branch counts by how much farther it lies than the nearest one at each fork.
                    heapq.heappush(queue, (far + distances[i] - distances[order[0]], count, node.children[i]))
                node = node.children[order[0]]
            yield node


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of vectors that are neither null, empty nor zero and have finite components."""
    values = F.col("embedding").cast("array<double>")
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), values.alias("embedding")).where(
        F.forall("embedding", fine) & F.exists("embedding", lambda x: x != 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_in(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest points of each query but itself, ties to the smaller id."""
    found = []
    for query, own in zip(queries, query_ids, strict=True):
        best_id, best = np.zeros(0, dtype=np.int64), np.zeros(0)
        for i in range(0, len(points), BLOCK // 64):
            part = ids[i:i + BLOCK // 64]
            distance = np.sqrt(np.square(points[i:i + BLOCK // 64] - query).sum(axis=1))
            other = part != own
            best_id, best = np.append(best_id, part[other]), np.append(best, distance[other])
            if len(best) > k:
                near = best <= np.partition(best, k - 1)[k - 1]
                best_id, best = best_id[near], best[near]
                order = np.lexsort((best_id, best))[:k]
                best_id, best = best_id[order], best[order]
        order = np.lexsort((best_id, best))[:k]
        found.append((np.full(len(order), own), best_id[order], best[order]))
    columns = zip(*found, strict=True) if found else ([np.zeros(0)],) * 3
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, columns), strict=True))).astype(
        {"query_id": "int64", "vec_id": "int64"})


_FOUND = "query_id long, vec_id long, score double"


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest per query of what several searches have found, with their rank."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def exact_neighbours(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The true neighbours of a few queries, by comparing them with every vector."""
    shared = vectors.sparkSession.sparkContext.broadcast((ids, queries))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = shared.value
        for batch in batches:
            if batch.num_rows:
                found = nearest_in(queries, ids, _matrix(batch.column(1)), batch.column(0).to_numpy(), k)
                yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    return ranked(vectors.select("vec_id", "embedding").mapInArrow(compare, _FOUND), k)


def visits_needed(tree: Tree, sizes: dict[int, int], queries: np.ndarray, wanted: list[list[int]]) -> int:
    """Vectors in the leaves to visit so that they hold RECALL of the wanted ones.

    ``wanted`` has the leaves of each query's true neighbours.
    """
    depth: list[int] = []
    for query, leaves in zip(queries, wanted, strict=True):
        missing, seen = list(leaves), 0
        for leaf in tree.best_bins(query):
            depth += [seen] * missing.count(leaf)
            missing = [x for x in missing if x != leaf]
            if not missing:
                break
            seen += sizes.get(leaf, 0)
    return int(np.quantile(depth, RECALL, method="higher")) + 1 if depth else 1


def shelves(sizes: dict[int, int]) -> dict[int, range]:
    """The shelves that each leaf's vectors stand on."""
    out, used, room = {}, 0, 0
    for leaf, n in sorted(sizes.items()):
        if n > room:
            first, used = used, used - (-n // SHELF)
            out[leaf], room = range(first, used), max(0, SHELF - n)
        else:
            out[leaf], room = range(used - 1, used), room - n
    return out


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """Search all ``vectors`` (vec_id, embedding) for the neighbours of those where column ``is_query`` is true.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    Euclidean distance in double precision; a query is not its own neighbour,
    and ties go to the smaller vec_id.  Vectors that are null, empty, zero or
    not finite take no part, nor do rows without a vec_id; a repeated row counts
    once.  All vectors have the same length, and one vec_id has one vector.
    """
    spark = vectors.sparkSession
    flagged = vectors.where(is_query).select(F.col("vec_id").cast("long"))
    points = usable(vectors)
    total = points.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    part = lambda df, share, seed: df.where(F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1 << 30)) < share * (1 << 30))
    sample = part(points, SAMPLE / total, 1).select("embedding").toArrow()["embedding"].combine_chunks()
    tree = Tree(_matrix(sample) if len(sample) else np.zeros((1, 1)))
    shared = spark.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.leaf_of(_matrix(batch.column(1))))],
                                                 names=["vec_id", "embedding", "leaf"])

    index = stored(points.mapInArrow(place, "vec_id long, embedding array<double>, leaf long"), "leaves")
    sizes = {r["leaf"]: r["count"] for r in index.groupBy("leaf").count().collect()}

    queries = stored(points.join(flagged, "vec_id", "left_semi"), "queries")
    asked = queries.count()
    trial = part(queries, CALIBRATION / max(asked, 1), 2).toArrow()
    budget = total
    if len(trial):
        ids, asking = trial["vec_id"].to_numpy(), _matrix(trial["embedding"].combine_chunks())
        true = exact_neighbours(index, ids, asking, k).join(index.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf")
        wanted: dict[int, list[int]] = {int(i): [] for i in ids}
        for row in true.collect():
            wanted[row["query_id"]].append(row["leaf"])
        budget = visits_needed(tree, sizes, asking, [wanted[int(i)] for i in ids])

    places = shelves(sizes)
    plan = spark.sparkContext.broadcast((sizes, places, budget))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, places, budget = plan.value
        for batch in batches:
            for i, point in enumerate(_matrix(batch.column(1)) if batch.num_rows else []):
                leaves: dict[int, list[int]] = {}
                seen = 0
                for leaf in shared.value.best_bins(point):
                    for shelf in places.get(leaf, ()):
                        leaves.setdefault(shelf, []).append(leaf)
                    seen += sizes.get(leaf, 0)
                    if seen >= max(budget, k + 1):
                        break
                own = batch.slice(i, 1).take(pa.array([0] * len(leaves)))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(list(leaves), pa.int32()), pa.array(list(leaves.values()), pa.list_(pa.int64()))],
                    names=["vec_id", "embedding", "shelf", "leaves"])

    visits = stored(queries.mapInArrow(visit, "vec_id long, embedding array<double>, shelf int, leaves array<long>"), "visits")
    # A shelf that very many queries visit has several copies, each for some of them; one that none visits is left out.
    copies = visits.groupBy("shelf").agg(F.ceil(F.count("*") / SHELF).cast("int").alias("copies"))
    visits = visits.join(copies, "shelf").withColumn("turn", F.pmod(F.xxhash64("vec_id"), F.col("copies")).cast("int")).drop("copies")
    layout = spark.createDataFrame([(leaf, own.start, len(own)) for leaf, own in places.items()], "leaf long, first int, parts int")
    held = (index.join(F.broadcast(layout), "leaf")
            .withColumn("shelf", (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))).cast("int"))
            .join(copies.toDF("shelf", "needed"), "shelf").withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("needed") - 1)))
            .drop("needed"))

    def search(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = [nearest_in(np.zeros((0, 1)), np.zeros(0), np.zeros((0, 1)), np.zeros(0), k)]
        asking, there = asking.drop_duplicates("vec_id"), there.drop_duplicates("vec_id")
        for leaf, own in there.groupby("leaf"):
            here = asking[[leaf in leaves for leaves in asking["leaves"]]]
            if len(here):
                found.append(nearest_in(np.stack(here["embedding"]), here["vec_id"].to_numpy(), np.stack(own["embedding"]),
                                        own["vec_id"].to_numpy(), k))
        return pd.concat(found).sort_values(["query_id", "score", "vec_id"]).groupby("query_id").head(k)

    found = visits.groupBy("turn", "shelf").cogroup(held.groupBy("turn", "shelf")).applyInPandas(search, _FOUND)
    return ranked(found, k).select("query_id", "rank", "vec_id", "score")
