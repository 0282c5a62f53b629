"""Operators against brute-force versions on small inputs the tests build."""

import random

import pytest

from kontora.operators.graph import connected_components
from kontora.operators.keys import assign_keys
from kontora.operators.ledger import TIME_SLICES, ordered_running_sum, time_slices
from kontora.operators.ranks import kth_smallest


@pytest.mark.parametrize("window_rows", [200_000, 50])
def test_kth_smallest_with_a_hot_group(spark, window_rows):
    rng = random.Random(3)
    data = [(1, rng.randint(-50, 50)) for _ in range(3000)]
    data += [(g, rng.randint(-5, 5)) for g in range(2, 40) for _ in range(rng.randint(1, 30))]
    df = spark.createDataFrame(data, "g int, v int")
    by_group = {}
    for g, v in data:
        by_group.setdefault(g, []).append(v)
    targets = [(g, "m", (len(vs) + 1) // 2) for g, vs in by_group.items()]
    targets += [(g, "p90", (9 * len(vs) + 9) // 10) for g, vs in by_group.items()]
    got = kth_smallest(df, ["g"], "v", spark.createDataFrame(targets, "g int, _target string, _k int"),
                       partitions=7, window_rows=window_rows)
    want = {(g, t): sorted(by_group[g])[k - 1] for g, t, k in targets}
    assert {(r.g, r._target): r.v for r in got.collect()} == want


def test_assign_keys_equals_global_rank_on_skewed_input(spark):
    data = [(1, i) for i in range(500)] + [(k, 0) for k in range(2, 60)]
    df = spark.createDataFrame(data, "a int, b int").repartition(5)
    keyed = assign_keys(df, "k", ["a", "b"], start=10, partitions=6)
    want = {row: i + 11 for i, row in enumerate(sorted(data))}
    assert {(r.a, r.b): r.k for r in keyed.collect()} == want


def test_running_sum_in_time_slices_with_known_values(spark):
    rng = random.Random(4)
    data = [(0 if i % 3 else rng.randint(1, 20), rng.randint(-10**12, 10**12), i, rng.randint(-9, 9)) for i in range(3000)]
    rows = spark.createDataFrame(data, "k int, at bigint, id int, v int")
    known = spark.createDataFrame([(k, 100 * k) for k in range(20)], "k int, opening int")  # key 20 is unknown
    slices, _ = time_slices(rows, "at")
    assert TIME_SLICES - 1 <= rows.select(slices).distinct().count() <= TIME_SLICES + 1
    got = ordered_running_sum(rows, "k", ["at", "id"], rows.v, slices, "total", lambda buckets: buckets.join(known, "k"))
    want, sums = {}, {}
    for k, _, i, v in sorted(data):
        sums[k] = sums.get(k, 0) + v
        if k < 20:
            want[i] = (sums[k], 100 * k)
    assert {r.id: (r.total, r.opening) for r in got.collect()} == want


def test_connected_components_match_brute_force(spark):
    # A chain, a star around one shared value, an isolated record and a pair.
    links = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c"),
             *[(10 + i, "hub") for i in range(30)], (50, "solo"), (60, "x"), (61, "x")]
    got = {r.node: r.label for r in connected_components(
        spark.createDataFrame(links, "node int, value string"), "node", "value").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_value = {}
    for n, v in links:
        by_value.setdefault(v, []).append(n)
    for ns in by_value.values():
        for n in ns[1:]:
            parent[find(n)] = find(ns[0])
    members = {}
    for n, _ in links:
        members.setdefault(find(n), set()).add(n)
    want = {n: min(members[find(n)]) for n, _ in links}
    assert got == want


def test_identity_groups_ignore_empty_numbers(spark):
    from kontora.plans.customers import identity_links

    # Made-up customers: punctuation-only phone numbers must not link anyone.
    customers = spark.createDataFrame(
        [(1, "12-3", "--"), (2, "123", None), (3, None, "(--)"), (4, None, "55 5")],
        "ID bigint, NationalIDNumber string, PhoneNumber string")
    links = {(r.CustomerId, r.value) for r in identity_links(customers).collect()}
    assert links == {(1, "n:123"), (2, "n:123"), (4, "p:555")}


def test_connected_components_collapse_a_long_chain(spark):
    # A chain of 300 records, each sharing one value with the next, listed in shuffled order.
    links = [(i, f"v{i}") for i in range(300)] + [(i + 1, f"v{i}") for i in range(299)]
    random.Random(5).shuffle(links)
    labels = connected_components(spark.createDataFrame(links, "node int, value string"), "node", "value")
    assert {r.label for r in labels.collect()} == {0}
