"""The prefix tree finds the groups that comparing every pair finds, in one block and over several."""

from __future__ import annotations

import numpy as np

from urlscope.llm.ngram_join import block_links
from urlscope.llm.words import distinct


def groups(n: int, links: list[tuple[int, int]]) -> list[int]:
    low = list(range(n))
    for _ in range(n):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_blocks_link_what_all_pairs_link():
    draw = np.random.default_rng(3)
    sets = {}
    for size in [1, 2, 7, 40, 60, 300, 700]:
        base = draw.integers(-(2**62), 2**62, size)
        for changed in [0, 0.02, 0.05, 0.1, 0.2]:
            one = np.where(draw.random(size) < changed, draw.integers(-(2**62), 2**62, size), base)
            for own in (one, one[: size - size // 9], np.append(one, draw.integers(0, 99, size // 12))):
                sets[tuple(distinct(own).tolist())] = distinct(own)
    sets = [own for own in sets.values() if len(own)]
    plain = [{*own.tolist()} for own in sets]
    n, half = len(sets), len(sets) // 2
    every = [(i, j) for i in range(n) for j in range(i) if 100 * len(plain[i] & plain[j]) >= 80 * len(plain[i] | plain[j])]
    first, second = sets[:half], sets[half:]
    split = block_links(first, None, 80) + [(a + half, b + half) for a, b in block_links(second, None, 80)]
    assert every and groups(n, every) == groups(n, block_links(sets, None, 80))
    assert groups(n, every) == groups(n, split + block_links(first, second, 80))


def test_no_sets():
    assert block_links([], None, 80) == block_links([], [], 80) == []
    assert len(distinct(np.zeros(0, np.int64))) == 0
    assert distinct(np.array([3, 1, 3, -2])).tolist() == [-2, 1, 3]
