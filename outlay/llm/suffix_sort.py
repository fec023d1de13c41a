"""Deep-shallow sorting of byte strings with their longest common prefixes.

A multikey sort orders the strings by their first bytes. Groups that still
agree after that shallow depth have long common prefixes, where comparing
byte by byte is slow; each such group goes into a blind trie, which looks at
one branching byte per node and compares whole strings only once per insert.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 16


def _common(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def blind_trie_order(strings: list[bytes]) -> list[tuple[bytes, int]]:
    """Distinct ``strings`` in order, each with its common prefix with the one before (0 for the first).

    An inner node is [depth, children by the byte at that depth]; where a
    string ends, the byte counts as -1. Leaves are the strings themselves.
    """
    byte = lambda s, depth: s[depth] if depth < len(s) else -1
    root: list | bytes = strings[0]
    for s in strings[1:]:
        node = root
        while isinstance(node, list):
            node = node[1].get(byte(s, node[0])) or next(iter(node[1].values()))
        depth = _common(s, node)
        other = byte(node, depth)
        above, node = None, root
        while isinstance(node, list) and node[0] < depth:
            above, node = node, node[1][byte(s, node[0])]
        if isinstance(node, list) and node[0] == depth:
            node[1][byte(s, depth)] = s
            continue
        split = [depth, {other: node, byte(s, depth): s}]
        if above is None:
            root = split
        else:
            above[1][byte(s, above[0])] = split
    ordered, stack = [], [(root, 0)]
    while stack:
        node, common = stack.pop()
        if isinstance(node, list):
            children = [node[1][k] for k in sorted(node[1])]
            stack += [(child, node[0]) for child in reversed(children[1:])]
            stack.append((children[0], common))
        else:
            ordered.append((node, common))
    return ordered


def sorted_with_prefixes(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Order of ``strings`` and each one's common prefix with the one before it in that order."""
    words = np.frombuffer(b"".join(s[:SHALLOW].ljust(SHALLOW, b"\0") for s in strings), dtype=">u8").reshape(-1, 2)
    shallow = np.lexsort((words[:, 1], words[:, 0]))
    first = np.append(True, (words[shallow[1:]] != words[shallow[:-1]]).any(axis=1))[: len(strings)]
    edges = np.append(np.flatnonzero(first), len(strings)).tolist()
    order, prefixes, last = [], [], b""
    for a, b in zip(edges[:-1], edges[1:]):
        rows: dict[bytes, list[int]] = {}
        for i in shallow[a:b].tolist():
            rows.setdefault(strings[i], []).append(i)
        for s, common in blind_trie_order(list(rows)):
            same = rows[s]
            order += same
            prefixes += [common or _common(s, last)] + [len(s)] * (len(same) - 1)
            last = s
    return np.array(order, dtype=np.int64), np.array(prefixes, dtype=np.int64)
