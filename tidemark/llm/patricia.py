"""A compressed radix trie of byte strings that spills whole subtrees to limit memory use."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

# Memory overhead per node, excluding its edge label.
NODE_BYTES = 300


class Entry(NamedTuple):
    """A string with its occurrence count (``copies``) and minimum id (``smallest``), if any.

    ``subtree`` selects the top-level branch that stores it and must be the same for equal strings.
    """

    subtree: int
    content: bytes
    smallest: int | None
    copies: int


@dataclass
class Node:
    """A trie node with its incoming ``edge`` label. It is terminal if ``copies`` is nonzero."""

    edge: bytes
    children: dict[int, "Node"] = field(default_factory=dict)
    smallest: int | None = None
    copies: int = 0


class PatriciaTrie:
    """A trie that deduplicates strings by exact byte comparison. ``size`` estimates memory use."""

    def __init__(self) -> None:
        self.size = 0
        self._subtrees: dict[int, Node] = {}
        self._sizes: dict[int, int] = {}

    def insert(self, entry: Entry) -> None:
        """Insert an entry, updating the count and minimum id of its terminal node."""
        node, content = (
            self._subtrees.setdefault(entry.subtree, Node(b"")),
            entry.content,
        )
        offset = added_bytes = 0
        while offset < len(content):
            child = node.children.get(content[offset])
            if child is None:
                child = Node(content[offset:])
                added_bytes += NODE_BYTES + len(child.edge)
            elif not content.startswith(child.edge, offset):
                prefix_length = _common_prefix_length(
                    child.edge, memoryview(content)[offset:]
                )
                split_node = Node(
                    child.edge[:prefix_length], {child.edge[prefix_length]: child}
                )
                child.edge, child = child.edge[prefix_length:], split_node
                added_bytes += NODE_BYTES
            node.children[content[offset]] = child
            node, offset = child, offset + len(child.edge)

        non_null_ids = (x for x in (node.smallest, entry.smallest) if x is not None)
        node.smallest = min(non_null_ids, default=None)
        node.copies += entry.copies
        self._sizes[entry.subtree] = self._sizes.get(entry.subtree, 0) + added_bytes
        self.size += added_bytes

    def heaviest_first(self) -> list[int]:
        """Return the ids of the in-memory subtrees in descending order of size."""
        return sorted(self._sizes, key=self._sizes.get, reverse=True)

    def spill(self, subtree: int) -> Iterator[Entry]:
        """Remove a subtree from the trie and yield an entry for each of its terminal nodes."""
        self.size -= self._sizes.pop(subtree)
        path = bytearray()
        stack = [(self._subtrees.pop(subtree), 0)]
        while stack:
            node, depth = stack.pop()
            path[depth:] = node.edge
            if node.copies:
                yield Entry(subtree, bytes(path), node.smallest, node.copies)
            stack.extend((child, len(path)) for child in node.children.values())


def merge_entries(entries: Iterable[Entry], budget: int) -> Iterator[Entry]:
    """Merge duplicate strings using a trie limited to about ``budget`` bytes.

    When over budget, the trie spills its largest subtrees, except the one being written to. If the
    input is grouped by subtree, each string is emitted once; otherwise duplicates may remain.
    """
    trie = PatriciaTrie()
    for entry in entries:
        trie.insert(entry)
        if trie.size > budget:
            for subtree in trie.heaviest_first():
                if subtree != entry.subtree and trie.size > budget // 2:
                    yield from trie.spill(subtree)
    for subtree in trie.heaviest_first():
        yield from trie.spill(subtree)


def _common_prefix_length(left: bytes, right: memoryview) -> int:
    length = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, length) != np.frombuffer(
        right, np.uint8, length
    )
    return int(mismatches.argmax()) if mismatches.any() else length
