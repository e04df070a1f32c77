"""Deep-shallow sorting of byte strings.

Multikey quicksort orders the strings to a shallow depth.  Groups that still
agree there share a long prefix; a blind trie orders each of them, reading
only the bytes at which its strings branch.
"""

from __future__ import annotations

STEP = 8


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of leading bytes that both strings share."""
    n = min(len(a), len(b))
    a, b = a[:n], b[:n]
    if a == b:
        return n
    return n - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8


def deep_shallow_order(strings: list[bytes], depth: int = 64) -> list[int]:
    """Indexes of the strings in ascending order; equal strings stay in the order given."""
    out: list[int] = []
    todo = [(list(range(len(strings))), 0)]
    while todo:
        group, at = todo.pop()
        if len(group) < 2:
            out += group
        elif at >= depth:
            out += blind_trie_order(strings, group)
        else:
            keys = {k: strings[k][at : at + STEP] for k in group}
            pivot = keys[group[len(group) // 2]]
            less, same, more = [], [], []
            for k in group:
                (same if keys[k] == pivot else less if keys[k] < pivot else more).append(k)
            # strings that end inside this step are equal
            todo += [(more, at), (same, at + STEP if len(pivot) == STEP else depth), (less, at)]
    return out


def blind_trie_order(strings: list[bytes], group: list[int]) -> list[int]:
    """Order strings with a long common prefix by inserting them one by one into a compacted trie.

    An inner node is [depth, {byte at that depth: child}], with -1 where a
    string ends; a leaf is the list of equal strings.  The search compares only branching bytes, then one
    full comparison with the leaf it reached gives the place of the new string.
    """
    root: list | tuple = ([group[0]],)
    for k in group[1:]:
        string, node = strings[k], root
        while len(node) == 2:
            depth, children = node
            byte = string[depth] if depth < len(string) else -1
            node = children.get(byte) or next(iter(children.values()))
        other = strings[node[0][0]]
        shared = common_prefix(string, other)
        if shared == len(string) == len(other):
            node[0].append(k)
            continue
        parent, byte, node = None, -1, root
        while len(node) == 2 and node[0] < shared:
            parent, byte = node, string[node[0]] if node[0] < len(string) else -1
            node = node[1][byte]
        own = string[shared] if shared < len(string) else -1
        if len(node) == 2 and node[0] == shared:
            node[1][own] = ([k],)
            continue
        split = (shared, {own: ([k],), other[shared] if shared < len(other) else -1: node})
        if parent is None:
            root = split
        else:
            parent[1][byte] = split
    out, todo = [], [root]
    while todo:
        node = todo.pop()
        if len(node) == 1:
            out += node[0]
        else:
            todo += [node[1][b] for b in sorted(node[1], reverse=True)]
    return out
