"""The distributed subset-sum search equals brute force on small made-up accounts."""

import itertools
import random

import pytest

from tillwright.operators import subset_sum as ss


def brute(items, target, size_hi=None):
    """All subsets (ids ascending) of (id, cents) items summing to target."""
    out = []
    n = len(items)
    for r in range(1, (size_hi or n) + 1):
        for combo in itertools.combinations(sorted(items), r):
            if sum(c for _, c in combo) == target:
                out.append(tuple(i for i, _ in combo))
    return sorted(out)


def frames(spark, groups):
    """groups: {account: (target, [(id, cents), ...])}"""
    cands = [(a, i, c) for a, (_, items) in groups.items() for i, c in items]
    targets = [(a, t) for a, (t, _) in groups.items()]
    c = spark.createDataFrame(cands, "account string, id bigint, cents bigint")
    t = spark.createDataFrame(targets, "account string, target bigint")
    return c, t


def random_groups(seed, count, max_n, spread=6):
    rnd = random.Random(seed)
    groups = {}
    next_id = 1
    for g in range(count):
        n = rnd.randint(0, max_n)
        items = []
        for _ in range(n):
            # zeros, duplicates and mixed signs on purpose
            items.append((next_id, rnd.choice([0, rnd.randint(-spread, spread), 3, -3])))
            next_id += 1
        target = rnd.randint(-spread, spread)
        groups[f"acct-{g}"] = (target, items)
    return groups


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_meet_in_the_middle_lists_every_match(spark, seed):
    groups = random_groups(seed, 6, 10)
    cands, targets = frames(spark, groups)
    got = {}
    for r in ss.mitm_list(cands, targets, ["account"], 20).collect():
        got.setdefault(r.account, []).append(tuple(r.ids))
        assert r.size == len(r.ids)
        assert list(r.ids) == sorted(r.ids)
    for account, (target, items) in groups.items():
        assert sorted(got.get(account, [])) == brute(items, target), account


@pytest.mark.parametrize("seed", [4, 5])
def test_meet_in_the_middle_counts_by_size(spark, seed):
    groups = random_groups(seed, 6, 12)
    cands, targets = frames(spark, groups)
    got = {(r.account, r.size): r.match_count for r in ss.mitm_count(cands, targets, ["account"], 20).collect()}
    for account, (target, items) in groups.items():
        want = {}
        for m in brute(items, target):
            want[len(m)] = want.get(len(m), 0) + 1
        for size, count in want.items():
            assert got.get((account, size)) == count
        assert sum(v for (a, _), v in got.items() if a == account) == sum(want.values())


def test_groups_over_the_limit_are_not_searched(spark):
    groups = {"big": (0, [(i, 0) for i in range(1, 8)]), "small": (0, [(100, 0)])}
    cands, targets = frames(spark, groups)
    got = ss.mitm_count(cands, targets, ["account"], 5).collect()
    assert {r.account for r in got} == {"small"}


@pytest.mark.parametrize("block", [3, 512])
@pytest.mark.parametrize("seed", [7, 8])
def test_bounded_sizes_equal_brute_force(spark, monkeypatch, seed, block):
    monkeypatch.setattr(ss, "BLOCK", block)
    groups = random_groups(seed, 4, 14, spread=4)
    cands, targets = frames(spark, groups)
    counts = {(r.account, r.size): r.match_count for r in ss.bounded_count(cands, targets, ["account"], 3).collect()}
    listed = {}
    for r in ss.bounded_list(cands, targets, ["account"], 3).collect():
        listed.setdefault(r.account, []).append(tuple(r.ids))
    for account, (target, items) in groups.items():
        want = brute(items, target, size_hi=3)
        assert sorted(listed.get(account, [])) == want
        for size in (1, 2, 3):
            n = sum(1 for m in want if len(m) == size)
            assert counts.get((account, size), 0) == n


def test_hot_group_with_repeated_amounts(spark, monkeypatch):
    monkeypatch.setattr(ss, "BLOCK", 4)
    items = [(i, -5) for i in range(1, 13)] + [(100 + i, 5) for i in range(6)] + [(200, 0)]
    groups = {"hot": (-10, items), "other": (1, [(300, 1), (301, 0)])}
    cands, targets = frames(spark, groups)
    counts = {(r.account, r.size): r.match_count for r in ss.bounded_count(cands, targets, ["account"], 3).collect()}
    want = brute(items, -10, size_hi=3)
    for size in (1, 2, 3):
        assert counts.get(("hot", size), 0) == sum(1 for m in want if len(m) == size)


def test_smallest_match_of_a_group_equals_all_subsets():
    rng = random.Random(4)
    for _ in range(300):
        n = rng.randint(1, 9)
        ids, cents, target = sorted(rng.sample(range(50), n)), [rng.randint(-5, 5) for _ in range(n)], rng.choice([-7, -2, 1, 3, 9])
        found = sorted((k, list(s)) for k in range(1, n + 1) for s in itertools.combinations(ids, k)
                       if sum(cents[ids.index(i)] for i in s) == target)
        want = (sum(k == found[0][0] for k, _ in found), found[0][1], len(found) == 1) if found else None
        assert ss.smallest_match(ids, cents, target) == want
    # Forty equal rows have 40!/(20! 20!) matches of twenty rows, which are counted without being listed.
    assert ss.smallest_match(list(range(40)), [1] * 40, 20) == (137846528820, list(range(20)), False)
