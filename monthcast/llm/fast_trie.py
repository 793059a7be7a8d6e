"""A compacted prefix trie whose nodes are found by hashing instead of walking.

A path is a chain of digests, one per depth, each standing for everything up to
that depth; it also holds a weight for the depth's own step.  A node spans the depths ``(top, depth]`` and is entered in a table
under its digest at the two-fattest of them, the one divisible by the highest
power of two.  A binary search over those depths finds where a new path leaves the
trie with about log2(depth) look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

#: Bytes of a hash and of the weight after it; together they are the digest of a depth, and a path is its digests joined.
HASH, WEIGHT = 16, 8
WIDTH = HASH + WEIGHT


def digest_at(path: bytes, depth: int) -> bytes:
    """The digest of the first ``depth`` steps; empty for none."""
    return path[WIDTH * (depth - 1):WIDTH * depth] if depth else b""


def two_fattest(top: int, depth: int) -> int:
    """The number in ``(top, depth]`` that is divisible by the highest power of two."""
    return depth & (-1 << ((top ^ depth).bit_length() - 1))


def shared_depth(one: bytes, other: bytes, low: int) -> int:
    """How many steps two paths share, given that they share ``low``."""
    high = min(len(one), len(other)) // WIDTH
    while low < high:
        middle = (low + high + 1) // 2
        if digest_at(one, middle) == digest_at(other, middle):
            low = middle
        else:
            high = middle - 1
    return low


@dataclass(slots=True)
class Node:
    """``path`` leads to the node's end or past it; ``members`` end exactly there and ``smallest`` is the least of them."""

    path: bytes
    top: int
    depth: int
    members: int = 0
    smallest: int | None = None


def smaller(one: int | None, other: int | None) -> int | None:
    return other if one is None else one if other is None else min(one, other)


class FastTrie:
    def __init__(self) -> None:
        self.root = Node(b"", 0, 0)
        self.handles: dict[bytes, Node] = {}
        self.first_steps: dict[bytes, Node] = {}

    def __len__(self) -> int:
        return len(self.handles)

    def _enter(self, node: Node) -> None:
        self.handles[digest_at(node.path, two_fattest(node.top, node.depth))] = node

    def last_whole_node(self, path: bytes) -> Node:
        """The deepest node that ``path`` passes through or ends at."""
        node, low, high = self.root, 0, len(path) // WIDTH
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(digest_at(path, middle))
            if found is None:
                high = middle - 1
            elif found.depth <= high and digest_at(found.path, found.depth) == digest_at(path, found.depth):
                node, low = found, found.depth
            else:  # the path leaves within this node, so nothing below it matches
                high = found.top
        return node

    def insert(self, path: bytes, members: int, smallest: int) -> None:
        """Add ``members`` equal paths, the least of which has the id ``smallest``."""
        depth = len(path) // WIDTH
        above = self.last_whole_node(path)
        if above.depth < depth:
            step = digest_at(path, above.depth + 1)
            below = self.first_steps.get(step)
            if below is None:
                node = Node(path, above.depth, depth)
            else:  # split the edge where the paths part
                node = Node(path, above.depth, shared_depth(path, below.path[:WIDTH * below.depth], above.depth + 1))
                del self.handles[digest_at(below.path, two_fattest(below.top, below.depth))]
                below.top = node.depth
                self._enter(below)
                self.first_steps[digest_at(below.path, below.top + 1)] = below
            self.first_steps[step] = node
            self._enter(node)
            if node.depth < depth:
                above, node = node, Node(path, node.depth, depth)
                self.first_steps[digest_at(path, node.top + 1)] = node
                self._enter(node)
            above = node
        above.members += members
        above.smallest = smaller(above.smallest, smallest)

    def expanded(self) -> Iterator[tuple[bytes, bytes | None, int, int, int]]:
        """Every depth of every edge: digest, digest one step up, depth, members below, smallest of them."""
        nodes = sorted(self.handles.values(), key=lambda node: -node.depth)
        ends = {digest_at(node.path, node.depth): node for node in nodes}
        for node in nodes:
            above = ends.get(digest_at(node.path, node.top), self.root)
            above.members += node.members
            above.smallest = smaller(above.smallest, node.smallest)
            for depth in range(node.top + 1, node.depth + 1):
                yield digest_at(node.path, depth), digest_at(node.path, depth - 1), depth, node.members, node.smallest
        if self.root.members:
            yield b"", None, 0, self.root.members, self.root.smallest
