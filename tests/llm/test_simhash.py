"""Near fingerprints in crowded groups against all pairs."""

from __future__ import annotations

import random

from civicflow.llm.simhash import near_fingerprints


def test_crowded_groups_connect_what_all_pairs_connect(spark):
    rng = random.Random(6)
    values = {0, 2**64 - 1}
    for base in (rng.getrandbits(64) for _ in range(4)):  # many values that agree in most blocks
        values |= {base ^ (rng.getrandbits(16) << 16 * rng.randrange(4)) for _ in range(120)}
        values |= {base ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(60)}
    values = sorted(values)

    def connected(links: list[tuple[int, int]]) -> dict[int, int]:
        least = {v: v for v in values}
        while True:
            old = dict(least)
            for a, b in links:
                least[a] = least[b] = min(least[a], least[b])
            if least == old:
                return least

    expected = connected([(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2])
    assert 4 < len(set(expected.values())) < len(values)
    signed = [(v - (v >> 63 << 64),) for v in values]
    for size in (20_000, 10):
        found = near_fingerprints(spark.createDataFrame(signed, "fingerprint bigint"), tree_size=size).collect()
        links = [(a % 2**64, b % 2**64) for a, b in found]
        assert all((a ^ b).bit_count() <= 2 for a, b in links)
        assert connected(links) == expected
