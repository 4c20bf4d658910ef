import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm.sharding import (
    SizeClass,
    best_fit_decreasing,
    plan_balanced_shards,
    shard_by_capacity,
    shard_evenly,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

size_lists = st.lists(st.integers(1, 60), max_size=80)


def make_size_classes(sizes: list[int]) -> list[SizeClass]:
    return [SizeClass(size, count) for size, count in Counter(sizes).items()]


def compute_loads(assignments) -> Counter:
    loads = Counter()
    for size, count, shard in assignments:
        loads[shard] += size * count
    return loads


@given(size_lists, st.integers(1, 100))
def test_best_fit_decreasing_matches_per_item_reference(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        candidate_shards = [
            shard for shard, load in enumerate(loads) if load + size <= capacity
        ]
        if candidate_shards:
            loads[max(candidate_shards, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    assert compute_loads(
        best_fit_decreasing(make_size_classes(sizes), capacity)
    ) == dict(enumerate(loads))


@given(size_lists, st.integers(1, 16))
def test_balanced_shard_loads_differ_by_at_most_largest_group(sizes, n_shards):
    loads = compute_loads(plan_balanced_shards(make_size_classes(sizes), n_shards))
    assert set(loads) == set(range(min(n_shards, len(sizes))))
    assert sum(loads.values()) == sum(sizes)
    all_loads = [loads[shard] for shard in range(n_shards)]
    assert max(all_loads) - min(all_loads) <= max(sizes, default=0)


@given(size_lists, st.integers(1, 16))
def test_balanced_plan_matches_per_item_best_fit(sizes, n_shards):
    remaining = sorted(sizes, reverse=True)
    oversized = []
    while remaining and remaining[0] * (n_shards - len(oversized)) > sum(remaining):
        oversized.append(remaining.pop(0))
    loads = [0] * (n_shards - len(oversized))
    target_load = sum(remaining) // len(loads)
    for size in remaining:
        candidate_loads = [load for load in loads if load + size <= target_load]
        loads[
            loads.index(max(candidate_loads) if candidate_loads else min(loads))
        ] += size
    assert sorted(
        compute_loads(plan_balanced_shards(make_size_classes(sizes), n_shards)).values()
    ) == sorted(filter(None, oversized + loads))


def test_assigns_large_groups_by_exact_size(spark):
    lengths = [300_003, 300_000, 299_999, 299_996]
    docs = documents(
        spark, [(doc_id, "x" * (length - 1)) for doc_id, length in enumerate(lengths)]
    )
    assert [
        row.shard for row in sorted(shard_by_capacity(docs, 599_999).collect())
    ] == [0, 1, 1, 0]


def make_corpus() -> list[tuple]:
    rng = random.Random(2)
    texts = [
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(300)),
        *["a copy " * 20] * 150,
        *EDGE_CASE_TEXTS,
    ]
    return [*enumerate(texts), (3, texts[3]), (None, "no id")]


def validate_shard_loads(rows: list[tuple], result: list) -> dict[int, int]:
    assert Counter((row.doc_id, row.size) for row in result) == Counter(
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in rows
    )
    texts = dict(rows)
    shards_by_text = defaultdict(set)
    rows_by_shard = defaultdict(list)
    for row in result:
        shards_by_text[texts[row.doc_id] or ""].add(row.shard)
        rows_by_shard[row.shard].append(row)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in rows_by_shard.items()
    }


def test_isolates_large_duplicate_group_and_balances_remaining_shards(spark):
    rows = make_corpus()
    result = shard_evenly(
        documents(spark, rows, ["size", "shard", "slot", "_group"]), 16
    ).collect()
    loads = validate_shard_loads(rows, result)
    assert loads.pop(0) == 150 * 141 and sorted(loads) == list(range(1, 16))
    assert max(loads.values()) - min(loads.values()) <= 20
    assert Counter(
        shard_evenly(documents(spark, rows[::-1], partitions=1), 16).collect()
    ) == Counter(result)


def test_only_oversized_groups_exceed_shard_capacity(spark):
    rows = [*make_corpus(), (1000, "long " * 100_000)]
    loads = validate_shard_loads(
        rows, shard_by_capacity(documents(spark, rows), 5000).collect()
    )
    within_capacity = [load for load in loads.values() if load <= 5000]
    assert sorted(set(loads.values()) - set(within_capacity)) == [150 * 141, 500_001]
    assert len(within_capacity) == -(-sum(within_capacity) // 5000)


def test_empty_input(spark):
    assert shard_evenly(documents(spark, []), 16).collect() == []
