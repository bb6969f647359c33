from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.support import create_df, read_rows
from tests.support import final_plan, collect_multiset, settings
from warchest.llm import bin_packing, queries, sharding
from warchest.llm.bin_packing import best_fit_decreasing, find_min_capacity
from warchest.llm.sharding import pack_shards, write_shards


def reference_best_fit_decreasing(sizes, capacity):
    """Pack items with naive best-fit decreasing, scanning all bins for each item."""
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [items for items in bins if sum(items) + size <= capacity]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def group_sizes_by_shard(rows, group_column):
    sizes = Counter()
    for row in rows:
        sizes[row.shard, row[group_column]] += row.size
    assert len({group_key for _, group_key in sizes}) == len(sizes)
    shards = range(1 + max(shard for shard, _ in sizes))
    return [
        sorted(
            (size for (group_shard, _), size in sizes.items() if group_shard == shard),
            reverse=True,
        )
        for shard in shards
    ]


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("seed", range(20))
def test_run_length_packing_matches_per_item_reference(seed):
    rng = random.Random(seed)
    sizes = [int(rng.paretovariate(0.8)) for _ in range(300)]
    capacity = rng.randint(5, 120)
    bins = defaultdict(list)
    for run in best_fit_decreasing(Counter(sizes), capacity):
        bins[run.shard] += [run.size] * (run.end - run.first)
    assert list(bins.values()) == reference_best_fit_decreasing(sizes, capacity)

    max_bins = rng.randint(1, 30)
    min_capacity = find_min_capacity(Counter(sizes), max_bins)
    assert (
        len(reference_best_fit_decreasing(sizes, min_capacity))
        <= max_bins
        < len(reference_best_fit_decreasing(sizes, min_capacity - 1))
    )


def test_tree_stays_balanced_after_sorted_inserts_and_removals():
    tree = None
    for free_space in range(4096):
        tree = bin_packing._insert(tree, bin_packing._Bin(free_space, free_space))
    for free_space in range(1000, 4000):
        popped_bin, tree = bin_packing._pop_ceiling(tree, bin_packing._Bin(1000, 0))
        assert popped_bin.room == free_space
    assert tree.height <= 1.45 * math.log2(1096)


def test_trillion_equal_sized_items_produce_one_run_per_bin():
    assert (
        len(
            list(
                best_fit_decreasing({100: 10**12}, find_min_capacity({100: 10**12}, 40))
            )
        )
        == 40
    )


def test_fixed_capacity_shards_match_reference_packing(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PAGE_GROUPS", 4)
    monkeypatch.setattr(sharding, "LANES", 3)
    rng = random.Random(1)
    rows = [
        {"text": "é" * rng.choice([2, 2, 2, 30, 90]), "source": str(rng.randrange(250))}
        for _ in range(300)
    ]
    rows += [
        {"text": "x" * 900, "source": None},
        {"text": None, "source": None},
        *[{"doc_id": 5, "source": "5"}] * 3,
    ]
    packed = pack_shards(
        create_df(spark, rows), capacity=700, group_by="source"
    ).collect()
    group_sizes = group_sizes_by_shard(packed, "source")
    assert group_sizes == reference_best_fit_decreasing(sum(group_sizes, []), 700)
    assert [932] in group_sizes and len(packed) == len(rows)
    assert_contiguous_slots(packed)


@pytest.mark.parametrize(("length", "shards"), [(50_000, 6), (100_000, 7)])
def test_sizes_are_rounded_up_only_above_64_kib(spark, length, shards):
    docs = create_df(spark, ["x" * (length + extra) for extra in range(12)])
    capacity = 2 * length + 43
    shard_sizes = [
        sum(sizes)
        for sizes in group_sizes_by_shard(
            pack_shards(docs, capacity=capacity).collect(), "text"
        )
    ]
    assert max(shard_sizes) <= capacity and len(shard_sizes) == shards


def test_shards_are_balanced_with_unsplit_groups_and_contiguous_slots(
    spark, sample_tables
):
    texts = {row["doc_id"]: row["text"].encode() for row in read_rows(sample_tables)}
    rows = queries.best_fit_shards(spark, sample_tables).collect()
    assert sorted(row[:3] for row in rows) == [
        (id_, len(text) + 16, zlib.crc32(text)) for id_, text in texts.items()
    ]
    assert_contiguous_slots(rows)
    shard_sizes, groups = Counter(), defaultdict(set)
    for row in rows:
        shard_sizes[row.shard] += row.size
        groups[row.shard].add(texts[row.doc_id])
    assert sorted(shard_sizes) == list(range(40)) and sum(
        map(len, groups.values())
    ) == len(set(texts.values()))
    multi_group_shard_sizes = [
        size for shard, size in shard_sizes.items() if len(groups[shard]) > 1
    ]
    assert max(multi_group_shard_sizes) <= 1.02 * min(multi_group_shard_sizes)


def test_writes_shards_in_slot_order_regardless_of_input_partitioning(spark, tmp_path):
    docs = create_df(spark, [f"text {i % 40}" for i in range(60)])
    packed = pack_shards(docs, shards=3)
    write_shards(pack_shards(docs.repartition(5), shards=3), str(tmp_path / "shards"))
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "shards")), *packed.columns
    ) == collect_multiset(packed)
    for shard in range(3):
        (file,) = (tmp_path / f"shards/shard={shard}").glob("*.parquet")
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == list(range(len(slots)))


def test_texts_are_shuffled_once(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(pack_shards(create_df(spark, ["a", "b", "c"]), shards=2))
    assert "Exchange" not in plan.partition("SortMergeJoin")[0]


@pytest.mark.parametrize("options", [{}, {"shards": 0}, {"capacity": 9, "shards": 2}])
def test_requires_exactly_one_of_capacity_or_shards(spark, options):
    with pytest.raises(ValueError, match="either"):
        pack_shards(create_df(spark, []), **options)
