"""Deep-shallow sorting of suffixes, to find which of them share a long prefix."""

from __future__ import annotations

import numpy as np

WORD = 8


def words_at(data: bytes) -> np.ndarray:
    """The eight bytes from each place on, as one big-endian number; needs eight bytes at least."""
    found = np.empty(len(data) - WORD + 1, np.uint64)
    for shift in range(WORD):
        count = (len(data) - shift) // WORD
        found[shift::WORD] = np.frombuffer(data, ">u8", count, shift)
    return found


def shared_prefixes(data: bytes, starts: np.ndarray, length: int, shallow: int = 32) -> list[list[int]]:
    """Sort suffixes and return those that share their first ``length`` bytes with another.

    ``starts`` are the suffixes' places in ``data``; each must have ``length`` bytes. The result
    lists indexes into ``starts``, a list for each shared prefix, in the prefixes' order.

    Up to the depth ``shallow`` a multikey quicksort tells suffixes apart, eight bytes at a time and
    all groups at once. Groups that still agree have a long common prefix; a blind trie orders each.
    """
    words, order, group = words_at(data), np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, min(shallow, length - WORD + 1), WORD):
        keys = words[starts[order] + depth]
        sort = np.argsort(keys)
        if depth:  # by group first: number the keys in order and sort both numbers as one
            ranked = keys[sort]
            rank = np.empty(len(sort), np.int64)
            rank[sort] = np.cumsum(np.concatenate([[0], ranked[1:] != ranked[:-1]]))
            sort = np.argsort(group << 32 | rank)
        order, keys, group = order[sort], keys[sort], group[sort]
        new = np.ones(len(order) + 1, bool)
        new[1:-1] = (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])
        tied = ~(new[:-1] & new[1:])  # a suffix alone in its group has found its place
        group, order, sorted_to = np.cumsum(new[:-1])[tied], order[tied], depth + WORD
        if not len(order):
            return []
    begins = np.flatnonzero(np.diff(group, prepend=group[0] - 1))
    leader = np.repeat(starts[order[begins]], np.diff(np.append(begins, len(order))))
    equal = np.ones(len(order), bool)
    for depth in [*range(sorted_to, length - WORD, WORD), length - WORD]:
        equal &= words[starts[order] + depth] == words[leader + depth]
    settled = np.logical_and.reduceat(equal, begins).tolist()  # nothing is left to order in these groups
    found, members, cuts = [], order.tolist(), [*begins.tolist(), len(order)]
    for a, b, done in zip(cuts, cuts[1:], settled):
        if done:
            found.append(members[a:b])
            continue
        trie = BlindTrie(length - sorted_to)
        for k, start in zip(members[a:b], (starts[order[a:b]] + sorted_to).tolist()):
            trie.add(data[start:start + length - sorted_to], k)
        found += [same for same in trie.leaves() if len(same) > 1]
    return found


class BlindTrie:
    """Orders strings of one length by looking at branching bytes only, then at one whole string."""

    def __init__(self, length: int):
        self.length, self.root = length, None

    def add(self, text: bytes, member: int) -> None:
        if self.root is None:
            self.root = (text, [member])
            return
        node = self.root
        while isinstance(node[1], dict):
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        other = node[0]
        if other == text:
            node[1].append(member)
            return
        differ = int.from_bytes(text) ^ int.from_bytes(other)
        place = self.length - (differ.bit_length() + 7) // 8
        above, node = None, self.root
        while isinstance(node[1], dict) and node[0] < place:
            above, node = node, node[1][text[node[0]]]
        if isinstance(node[1], dict) and node[0] == place:
            node[1][text[place]] = (text, [member])
            return
        fork = (place, {other[place]: node, text[place]: (text, [member])})
        if above is None:
            self.root = fork
        else:
            above[1][text[above[0]]] = fork

    def leaves(self) -> list[list[int]]:
        """The members of each different string, in the strings' order."""
        found, left = [], [self.root] if self.root else []
        while left:
            node = left.pop()
            if isinstance(node[1], dict):
                left += [node[1][byte] for byte in sorted(node[1], reverse=True)]
            else:
                found.append(node[1])
        return found
