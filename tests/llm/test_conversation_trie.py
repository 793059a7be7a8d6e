"""The tree of shared beginnings against plain versions, on small invented conversations."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from monthcast.llm import conversation_trie as ct
from monthcast.llm.fast_trie import WIDTH, FastTrie, digest_at, two_fattest


def path_of(steps):
    """A path whose digests spell out the steps so far."""
    return b"".join("".join(steps[:i + 1]).encode().rjust(WIDTH, b".") for i in range(len(steps)))


@pytest.mark.parametrize(("top", "depth"), [(0, 1), (0, 7), (3, 4), (4, 7), (8, 11), (15, 40)])
def test_two_fattest_has_most_factors_of_two(top, depth):
    assert two_fattest(top, depth) == max(range(top + 1, depth + 1), key=lambda n: n & -n)


@pytest.mark.parametrize("seed", range(8))
def test_trie_finds_every_beginning(seed):
    rng = random.Random(seed)
    paths = [[rng.choice("ab") for _ in range(rng.randrange(12))] for _ in range(120)]
    trie, wanted = FastTrie(), collections.defaultdict(list)
    for i, steps in enumerate(paths):
        trie.insert(path_of(steps), 1, i)
        whole = trie.last_whole_node(path_of(steps))
        assert (whole.depth, digest_at(whole.path, whole.depth)) == (len(steps), digest_at(path_of(steps), len(steps)))
        for depth in range(len(steps) + 1):
            wanted[digest_at(path_of(steps), depth)].append(i)
    got = {key: (members, smallest) for key, _, _, members, smallest in trie.expanded()}
    assert got == {key: (len(ids), min(ids)) for key, ids in wanted.items()}


def tree_of(conversations):
    """All result columns by definition: members by comparing beginnings, sums by walking subtrees."""
    members = collections.defaultdict(list)
    for conv_id, said in conversations.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv_id)
    children = {node: [n for n in members if len(n) == len(node) + 1 and n[:-1] == node] for node in members}

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    for node, ids in members.items():
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        yield (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
               sum(not children[n] for n in below(node)),
               sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below(node) if n), hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("nodes_at_once", [3, 200_000])
def test_tree_matches_its_definition(spark, monkeypatch, nodes_at_once):
    monkeypatch.setattr(ct, "NODES_AT_ONCE", nodes_at_once)
    rng = random.Random(5)
    said = {i: [("user", rng.choice(["", "hé", "日本"])) for _ in range(rng.choice([1, 2, 3, 9]))] for i in range(80)}
    said |= {90: said[1], 91: said[1], 92: said[2] + [("user", "x"), ("assistant", "x")], 93: [], 94: [("a:b", "c")], 95: [("a", "b:c")]}
    rows = [(i, None if t == 0 else t, role or None, text or None, "own") for i, turns in said.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "no conversation", "own")],
                                  "conv_id long, turn long, role string, text string, key string")
    ids = spark.createDataFrame([(i,) for i in [*said, None, 1]], "conv_id long")
    order = lambda r: (r[1], r[0])
    assert sorted(map(tuple, ct.conversation_trie(turns, ids).collect()), key=order) == sorted(tree_of(said), key=order)


def test_tree_of_nothing_and_of_silence(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert ct.conversation_trie(turns).count() == 0
    assert ct.conversation_trie(turns, spark.createDataFrame([(2,), (10,)], "conv_id long")).collect() == [
        (2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,10").hexdigest())]
