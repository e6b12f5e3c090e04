"""The packing plan against exact search and the lower bound."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np

from tenantmap.llm import packing


def test_knapsack_is_the_best_of_all_choices():
    rnd = random.Random(2)
    for _ in range(30):
        sizes = np.array(sorted(rnd.sample(range(1, 20), 4)))
        prices, left = np.array([rnd.uniform(1, 9) for _ in sizes]), np.array([rnd.randint(1, 4) for _ in sizes])
        found = packing.best_configuration(sizes, prices, left, 30)
        worth = dict(zip(sizes.tolist(), prices))
        best = max(sum(n * p for n, p in zip(pick, prices)) for pick in itertools.product(*(range(n + 1) for n in left))
                   if (np.array(pick) * sizes).sum() <= 30)
        assert sum(s * n for s, n in found.items()) <= 30 and all(found[s] <= n for s, n in zip(sizes.tolist(), left))
        assert abs(sum(n * worth[s] for s, n in found.items()) - best) < 1e-9


def test_plan_holds_every_piece_once_in_few_sequences():
    rng = np.random.default_rng(4)
    for pieces in (0, 1, 500, 400_000):
        counts = np.bincount(np.clip(rng.lognormal(5.5, 1, pieces).astype(int), 1, 1024), minlength=1025)
        plan, placed = packing.plan_sequences(counts, 1024), Counter()
        for config, times in plan:
            assert times > 0 and sum(s * n for s, n in config.items()) <= 1024
            for s, n in config.items():
                placed[s] += n * times
        assert placed == Counter({s: int(n) for s, n in enumerate(counts) if n})
        least = -(-int((counts * np.arange(1025)).sum()) // 1024)
        assert sum(t for _, t in plan) <= least * 1.01 + 1 and len(plan) < 2500
