"""A tree over token bitmaps that finds the pairs of sets which may be similar.

A set's signature has a bit for each hashed token. An inner node holds the OR of its members'
bitmaps, the range of their sizes, and the most tokens that any member has beyond its own bits.
Two nodes can only hold a similar pair if as many tokens as such a pair shares fit into the bits
that both nodes have, so a traversal of two trees at once drops whole pairs of nodes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS = 2048
FAN = 4  # members of a node


def signature(tokens: np.ndarray) -> bytes:
    """The bitmap of 64-bit token hashes."""
    bits = np.zeros(BITS, dtype=np.uint8)
    bits[tokens & (BITS - 1)] = 1
    return np.packbits(bits).tobytes()


@dataclass(slots=True)
class Node:
    bits: int
    least: int  # size of the smallest member
    most: int
    beyond: int
    below: list[Node]
    item: int  # of a leaf, its place in the input


def tree(sets: list[tuple[int, bytes]]) -> Node:
    """Builds a tree from (size, signature), members of a node being neighbours by size."""
    level = []
    for place in sorted(range(len(sets)), key=sets.__getitem__):
        size, signed = sets[place]
        bits = int.from_bytes(signed)
        level.append(Node(bits, size, size, size - bits.bit_count(), [], place))
    while len(level) > 1:
        above = []
        for i in range(0, len(level), FAN):
            part = level[i:i + FAN]
            bits = 0
            for n in part:
                bits |= n.bits
            above.append(Node(bits, part[0].least, max(n.most for n in part), max(n.beyond for n in part), part, -1))
        level = above
    return level[0]


def possible(a: Node, b: Node, percent: int) -> bool:
    """Whether some pair below the nodes can reach the Jaccard similarity, by their bounds.

    A similar pair shares at least J / (1 + J) of its summed sizes.
    """
    if 100 * a.most < percent * b.least or 100 * b.most < percent * a.least:
        return False
    shared = (a.bits & b.bits).bit_count() + min(a.beyond, b.beyond)
    return (100 + percent) * min(shared, a.most, b.most) >= percent * (a.least + b.least)


def pairs(a: Node, b: Node, percent: int):
    """Places of the leaves below ``a`` and ``b`` that may be similar; each pair once if a is b."""
    stack = [(a, b)]
    while stack:
        a, b = stack.pop()
        if a is b:
            for i, x in enumerate(a.below):
                stack += [(x, y) for y in a.below[i:]]
        elif possible(a, b, percent):
            if not a.below and not b.below:
                yield a.item, b.item
            elif b.below and (not a.below or b.most - b.least >= a.most - a.least):
                stack += [(a, y) for y in b.below]
            else:
                stack += [(x, b) for x in a.below]
