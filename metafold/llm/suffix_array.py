"""Suffix arrays of byte strings in numpy, with the common prefixes of neighbours."""

from __future__ import annotations

import numpy as np

from metafold.llm.text import PAD, eight_bytes

MAX_BYTES = (1 << 21) - 2  # so that two ranks and a position fit into 64 bits
FIRST = 5  # bytes that the first sort looks at


def suffix_ranks(data: np.ndarray) -> np.ndarray:
    """The rank of the suffix at every position of ``data``, which ends with PAD zero bytes and holds no other.

    Larsson and Sadakane's refinement: suffixes are sorted by their first few
    bytes; groups that are still equal are then sorted by the rank of what
    follows, which doubles the depth each time.  Suffixes that are already
    alone in their group take no further part.
    """
    n = len(data) - PAD
    if n > MAX_BYTES:
        raise ValueError(f"a shard may hold {MAX_BYTES} bytes")
    low = np.uint64((1 << 21) - 1)
    place_bits = np.uint64(21)
    place = np.arange(n, dtype=np.uint64)
    keys = np.sort((eight_bytes(data)[:n].byteswap() >> np.uint64(64 - 8 * FIRST) << place_bits) | place)
    rank = np.zeros(n + 1, np.uint64)  # 0: the end of the text
    base = np.ones(n, np.uint64)  # rank of the first suffix of each one's group, in the order of keys
    first = np.arange(n)  # where that group begins among keys
    depth = FIRST
    while len(keys):
        at, groups = (keys & low).astype(np.int64), keys >> place_bits
        fresh = np.ones(len(keys), np.bool_)
        fresh[1:] = groups[1:] != groups[:-1]
        begins = np.flatnonzero(fresh)
        sizes = np.diff(np.append(begins, len(keys)))
        if depth == FIRST:
            new = np.repeat(begins + 1, sizes).astype(np.uint64)
        else:  # a group keeps its ranks: its parts start where the sizes before them end
            new = np.repeat(base[begins] + (begins - first[begins]).astype(np.uint64), sizes)
        rank[at] = new
        open_ = np.repeat(sizes > 1, sizes)
        at, base = at[open_], new[open_]
        follower = rank[np.minimum(at + depth, n)]
        keys = np.sort((base << np.uint64(42)) | (follower << place_bits) | at.astype(np.uint64))
        base = keys >> np.uint64(42)
        start = np.ones(len(keys), np.bool_)
        start[1:] = base[1:] != base[:-1]
        begin = np.flatnonzero(start)
        first = np.repeat(begin, np.diff(np.append(begin, len(keys))))
        depth *= 2
    return rank[:n].astype(np.int64) - 1


def common_prefixes(data: np.ndarray, ranks: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For ``counts[i]`` positions from ``starts[i]`` on: the position, the suffix before it in order, and their common prefix.

    Kasai's rule: one position further on, the common prefix is shorter by one
    byte at most, so comparing goes on from there.  All stretches of text are
    followed at the same time.  The first suffix in order has none before it
    and gets a prefix of 0.
    """
    n = len(data) - PAD
    order = np.empty(n, np.int64)
    order[ranks] = np.arange(n)
    view = eight_bytes(data)
    known = np.zeros(len(starts), np.int64)
    out = []
    for step in range(int(counts.max(initial=0))):
        live = np.flatnonzero(counts > step)
        here = starts[live] + step
        before = order[ranks[here] - 1]  # of the first suffix: the last one, set right below
        h = np.maximum(known[live] - 1, 0)
        going = np.arange(len(live))
        while len(going):
            a, b = here[going] + h[going], before[going] + h[going]
            inside = np.maximum(a, b) < n
            differ = view[np.minimum(a, n)] ^ view[np.minimum(b, n)]
            same = np.where(differ == 0, 8, np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) >> 3)
            h[going] += np.where(inside, same, 0)
            going = going[inside & (differ == 0)]
        h = np.where(ranks[here] == 0, 0, np.minimum(h, n - np.maximum(here, before)))
        known[live] = h
        out.append((here, before, h))
    return tuple(np.concatenate([o[k] for o in out]) if out else np.zeros(0, np.int64) for k in range(3))
