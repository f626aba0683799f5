"""Items ordered together, against counting every pair of every order."""

import collections
import itertools

import numpy as np
import pytest

from tallyframe.operators.baskets import companions


def plain(rows, top):
    held = collections.defaultdict(set)
    for order, item in rows:
        if order:
            held[order].add(item)
    pairs, totals = collections.Counter(), collections.Counter()
    for items in held.values():
        totals.update(items)
        pairs.update(itertools.permutations(items, 2))
    found = collections.defaultdict(list)
    for (item, other), orders in pairs.items():
        found[item].append((-orders, other))
    return {(item, i + 1, other, -n, -n / totals[item]) for item, others in found.items() for i, (n, other) in enumerate(sorted(others)[:top])}


@pytest.mark.parametrize("together", [3, 500])
def test_companions_equal_a_count_of_all_pairs(spark, together):
    rng = np.random.default_rng(6)
    rows = [(f"o{rng.integers(60)}", f"i{min(rng.integers(25), rng.integers(25))}") for _ in range(400)]
    rows += [("", "i1"), ("", "i2"), (None, "i3"), ("alone", "i99"), ("o1", "I1"), ("o1", "i1 ")]
    got = companions(spark.createDataFrame(rows, "orderId string, itemId string"), 5, together)
    assert {tuple(r) for r in got.collect()} == plain(rows, 5)


def test_an_order_with_thousands_of_items(spark):
    items = [f"{i:04}" for i in range(3000)]
    rows = [("large", item) for item in items] + [("small", "0000"), ("small", "2999")]
    got = companions(spark.createDataFrame(rows, "orderId string, itemId string"), 2)
    found = {(r.itemId, r.rank): (r.companion, r.orders) for r in got.collect()}
    assert len(found) == 6000
    assert found["0000", 1] == ("2999", 2) and found["0000", 2] == ("0001", 1) and found["0007", 2] == ("0001", 1)
