"""Mix documents from a tree of sources to target weights.

A budget of tokens is passed down the tree by weight.  What a source cannot
give goes to its siblings first, and only what their whole branch lacks goes to
the branches next to it.  Each source then gives the beginning of a seeded
order of its documents, and starts over in a new order if it may repeat.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.llm.length_buckets import word_count

Path = tuple[str, ...]

#: Parts of a source's order whose tokens are added up before single documents are looked at.
SLICES = 1024


def shared_out(amount: float, weights: list[float], room: list[float]) -> list[float]:
    """Split ``amount`` by weight; what one cannot take goes to the others by their weights."""
    given = [0.0] * len(room)
    open_ = [i for i in range(len(room)) if room[i] > 0 and weights[i] > 0]
    while open_ and amount > 1e-9:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if amount * weights[i] / total >= room[i]]
        if not full:
            for i in open_:
                given[i] = amount * weights[i] / total
            break
        for i in full:
            given[i] = room[i]
        amount -= sum(room[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return given


def budgets(room: Mapping[Path, float], weights: Mapping[Path, float], amount: float, at: Path = ()) -> dict[Path, float]:
    """Tokens that each leaf of the tree gives.

    ``room`` has what each leaf can give at most.  ``weights`` has the weight of
    any node among its siblings, 1 if it is not named; a weight of 0 shuts a node out.
    """
    able: dict[Path, float] = {}
    for leaf, tokens in room.items():
        if weights.get(leaf[:len(at) + 1], 1.0) > 0:
            able[leaf[:len(at) + 1]] = able.get(leaf[:len(at) + 1], 0.0) + tokens
    nodes = sorted(able)
    given = shared_out(amount, [weights.get(n, 1.0) for n in nodes], [able[n] for n in nodes])
    out: dict[Path, float] = {}
    for node, tokens in zip(nodes, given, strict=True):
        if node in room:
            out[node] = tokens
        else:
            out |= budgets({leaf: n for leaf, n in room.items() if leaf[:len(node)] == node}, weights, tokens, node)
    return out


def mixed_sources(docs: DataFrame, levels: list[str], weights: Mapping[Path, float], share: float, epochs: int = 1,
                  seed: int = 17) -> DataFrame:
    """Select documents so that their tokens follow the weights.

    ``levels`` name the columns of the tree from the root down; a null value is
    the node "".  ``share`` of all tokens (words and an end token) is the budget
    asked for, and a document is taken ``epochs`` times at most.  Returns the
    chosen rows of ``docs`` with ``epoch``, from 0.  A leaf gives whole documents
    up to its budget.  Repeated rows count each; a row without a doc_id takes
    part like any other.
    """
    names = [f"_node_{i}" for i in range(len(levels))]
    rows = docs.withColumns({n: F.coalesce(F.col(c).cast("string"), F.lit("")) for n, c in zip(names, levels, strict=True)})

    def in_order(epoch: int) -> DataFrame:
        return rows.withColumn("_order", F.xxhash64(F.lit(seed), F.lit(epoch), "doc_id", F.sha1("text"))).withColumn(
            "_slice", F.pmod("_order", F.lit(SLICES)))

    slices = [in_order(e).groupBy(*names, "_slice").agg(F.sum(word_count()).alias("_tokens")) for e in range(epochs)]
    # The tree has a row per leaf; sources are a matter of configuration and fit in memory.
    have = {tuple(r[n] for n in names): r["_tokens"] for r in slices[0].groupBy(*names).agg(F.sum("_tokens").alias("_tokens")).collect()}
    given = budgets({leaf: float(n * epochs) for leaf, n in have.items()}, weights, share * sum(have.values()))
    chosen = []
    for epoch in range(epochs):
        wanted = [(*leaf, int(given.get(leaf, 0) + 0.5) - epoch * n) for leaf, n in have.items()]
        wanted = docs.sparkSession.createDataFrame(
            [row for row in wanted if row[-1] > 0], ", ".join(f"{n} string" for n in names) + ", _wanted long")
        upto = F.sum("_tokens").over(Window.partitionBy(*names).orderBy("_slice"))
        # Per leaf: the slice in which its budget ends (SLICES: none), and the tokens left for that slice.
        cut = (slices[epoch].join(F.broadcast(wanted), names).withColumn("_upto", upto)
               .groupBy(*names).agg(F.coalesce(F.min(F.when(F.col("_upto") > F.col("_wanted"), F.struct(
                   "_slice", (F.col("_wanted") - F.col("_upto") + F.col("_tokens")).alias("_left")))),
                   F.struct(F.lit(SLICES).cast("long").alias("_slice"), F.lit(0).cast("long").alias("_left"))).alias("_cut")))
        own = in_order(epoch).join(F.broadcast(cut), names)
        used = F.sum(word_count()).over(Window.partitionBy(*names).orderBy("_order").rowsBetween(Window.unboundedPreceding, 0))
        edge = own.where("_slice = _cut._slice").withColumn("_used", used).where("_used <= _cut._left")
        for part in (own.where("_slice < _cut._slice"), edge):
            chosen.append(part.select(*docs.columns, F.lit(epoch).alias("epoch")))
    return reduce(DataFrame.unionByName, chosen)
