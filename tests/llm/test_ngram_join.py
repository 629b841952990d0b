"""Linking sets of n-grams where many similar texts meet."""

import time

import numpy as np

from lexflow.llm.ngram_join import link_sets


def family(rng, members, size, changes, values):
    """Distinct sets that each change some n-grams of one set (made up for the test)."""
    base, found = rng.integers(0, values, size).astype(np.uint64), {}
    for _ in range(members):
        own = base.copy()
        at = rng.integers(0, size, rng.integers(0, changes + 1))
        own[at] = rng.integers(0, values, len(at))
        own = np.unique(own)
        found[own.tobytes()] = own
    return list(found.values())


def components(count, links):
    """The smallest place that links reach from each place."""
    least = list(range(count))
    for a, b in links:
        old, new = max(least[a], least[b]), min(least[a], least[b])
        least = [new if x == old else x for x in least]
    return least


def test_links_connect_what_similar_pairs_connect():
    rng = np.random.default_rng(5)
    for _ in range(150):
        sets = family(rng, 30, int(rng.integers(1, 50)), 8, int(rng.choice([100, 1 << 40])))
        percent = int(rng.choice([50, 80, 90]))
        common = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
        pairs = [(i, j) for i in range(len(sets)) for j in range(i)
                 if 100 * common[i][j] >= percent * (len(sets[i]) + len(sets[j]) - common[i][j])]
        assert components(len(sets), link_sets(sets, percent)) == components(len(sets), pairs)


def test_a_large_family_takes_seconds():
    sets = family(np.random.default_rng(6), 1800, 150, 30, 1 << 40)
    start = time.process_time()
    assert len(link_sets(sets, 90)) > 300
    assert time.process_time() - start < 20
