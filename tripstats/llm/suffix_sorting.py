"""Deep-shallow suffix sorting: order strings and tell the prefix each shares with the next.

Strings are first ordered on a shallow prefix, eight bytes at a time, so that only strings
equal so far are compared further. Groups that are still tied have long common prefixes;
blind tries order those. A blind trie stores only the depths at which strings part, so an
insertion walks the trie without reading the string in full and then compares it once.
"""

from __future__ import annotations

import numpy as np

SHALLOW_WORDS = 3


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


class BlindTrie:
    """Nodes are (depth, children by byte) lists; leaves are lists of equal strings' numbers."""

    def __init__(self, strings: list[bytes], first: int):
        self.strings = strings
        self.root: list = [first]

    def insert(self, number: int) -> None:
        string = self.strings[number]
        node = self.root
        while isinstance(node[-1], dict):
            depth, children = node
            node = children.get(string[depth] if depth < len(string) else -1) or next(iter(children.values()))
        other = self.strings[node[0]]
        shared = common_prefix(string, other)
        if shared == len(string) == len(other):
            node.append(number)
            return
        parent, node = None, self.root
        while isinstance(node[-1], dict) and node[0] < shared:
            parent, node = node, node[1][string[node[0]]]
        own = string[shared] if shared < len(string) else -1
        if isinstance(node[-1], dict) and node[0] == shared:
            node[1][own] = [number]
            return
        split = [shared, {own: [number], other[shared] if shared < len(other) else -1: node}]
        if parent is None:
            self.root = split
        else:
            parent[1][string[parent[0]]] = split

    def ordered(self) -> tuple[list[int], list[int]]:
        """Numbers in string order, and the prefix each shares with the one before it."""
        order, shared = [], []
        stack = [(self.root, 0)]
        while stack:
            node, depth = stack.pop()
            if isinstance(node[-1], dict):
                keys = sorted(node[1], reverse=True)
                stack.extend((node[1][key], node[0]) for key in keys[:-1])
                stack.append((node[1][keys[-1]], depth))
            else:
                order.extend(node)
                shared.extend([depth] + [len(self.strings[node[0]])] * (len(node) - 1))
        return order, shared


def deep_shallow_sort(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(order, shared): ``shared[i]`` bytes are common to the strings at i - 1 and i.

    Prefixes shorter than the shallow depth are reported as 0.
    """
    width = 8 * SHALLOW_WORDS
    heads = np.frombuffer(b"".join(s[:width].ljust(width, b"\0") for s in strings), ">u8").reshape(-1, SHALLOW_WORDS)
    order = np.arange(len(strings))
    tied = np.zeros(len(strings), np.int64)
    for k in range(SHALLOW_WORDS):
        word = heads[order, k]
        step = np.lexsort((word, tied))
        order, tied, word = order[step], tied[step], word[step]
        parts = np.concatenate([[False], (tied[1:] != tied[:-1]) | (word[1:] != word[:-1])])
        tied = np.cumsum(parts)
    shared = np.zeros(len(strings), np.int64)
    bounds = np.flatnonzero(np.concatenate([[True], tied[1:] != tied[:-1], [True]])).tolist()
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first > 1:
            group = order[first:last].tolist()
            trie = BlindTrie(strings, group[0])
            for number in group[1:]:
                trie.insert(number)
            order[first:last], shared[first:last] = trie.ordered()
    return order, shared
