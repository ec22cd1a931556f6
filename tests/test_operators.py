"""Compare each operator with a brute-force reference implementation on skewed data."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    lit,
    sort_array,
)

from tests.comparing import rows_of
from tillhouse.frames import create_local_df
from tillhouse.operators import pairs
from tillhouse.operators.asof import join_as_of_day
from tillhouse.operators.components import connected_components
from tillhouse.operators.keys import with_surrogate_keys
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.ordered import SLICE_COLUMN, OrderedRows
from tillhouse.operators.pairs import count_frequent_pairs
from tillhouse.operators.ranking import with_ranks

pytestmark = pytest.mark.usefixtures("many_partitions")

GROUPS = ["hot"] * 7 + ["a", "b", "z"]


def make_df(spark, rows, **schema):
    return create_local_df(
        spark, [dict(zip(schema, row, strict=True)) for row in rows], schema
    )


def test_latest_per_key_breaks_ties_deterministically(spark):
    rows = [
        ("k", 1, "old"),
        ("k", 2, "b"),
        ("k", 2, "a"),
        ("k", 2, None),
        ("k", None, "undated"),
        ("m", 1, None),
    ]
    for input_rows in (rows, rows[::-1]):
        versions_df = make_df(
            spark, input_rows, key="string", time="int", value="string"
        )
        latest_df = latest_per_key(
            versions_df, ["key"], ["time"], versions=F.count("*")
        )
        assert rows_of(latest_df) == [("k", 2, "b", 5), ("m", 1, None, 1)]


def test_surrogate_keys_are_unique_nearly_dense_and_independent_of_partitioning(spark):
    row_count, key_offset = 50_000, 2**40
    first_df, second_df = (
        with_surrogate_keys(
            spark.range(row_count).repartition(num_partitions),
            "key",
            ["id"],
            key_offset,
            row_count,
        )
        for num_partitions in (2, 7)
    )
    key_count, min_key, max_key = first_df.agg(
        count_distinct("key"), F.min("key"), F.max("key")
    ).first()
    assert (
        key_count == row_count
        and key_offset < min_key
        and max_key < key_offset + 1.1 * row_count
    )
    assert first_df.exceptAll(second_df).isEmpty()


@pytest.mark.parametrize("group_by", [["group"], []])
def test_ranks_are_correct_across_buckets_and_ties(spark, group_by):
    rng = Random(1)
    amounts = [
        Decimal(text)
        for text in (
            "-1000.01",
            "-1000",
            "-0.01",
            "0",
            "999.99",
            "1000",
            "1000.01",
            "5e8",
        )
    ]
    rows = [(rng.choice(GROUPS), rng.choice(amounts)) for _ in range(200)]
    df = make_df(spark, rows, group="string", value="decimal(22,2)")
    ranked_rows = with_ranks(df, "value", group_by).collect()

    assert len(ranked_rows) == len(rows)
    for row in ranked_rows:
        group_values = [
            value for group, value in rows if not group_by or group == row.group
        ]
        greater_values = [value for value in group_values if value > row.value]
        assert (row.rank, row.dense_rank) == (
            len(greater_values) + 1,
            len(set(greater_values)) + 1,
        )
        assert (row.ties, row.group_rows, row.group_total) == (
            group_values.count(row.value),
            len(group_values),
            sum(group_values),
        )


def test_running_sum_lag_and_lead_span_range_partitions(spark):
    rng = Random(2)
    rows = [(rng.choice(GROUPS), time, rng.randrange(-5, 6)) for time in range(400)]
    ordered = OrderedRows.of(
        make_df(spark, rows, group="string", time="int", value="int"),
        ["time"],
        ["group"],
    )
    assert (
        ordered.sliced.where("group = 'hot'").select(SLICE_COLUMN).distinct().count()
        > 3
    )

    filtered = ordered.where(
        ~col("time").between(100, 300)
    )  # Leaves some range partitions empty
    result = (
        filtered.with_running_sums(total=col("value"))
        .with_previous("before", "time")
        .with_next("after", "time")
    )
    expected = []
    for group in sorted(set(GROUPS)):
        group_rows = [
            row for row in rows if row[0] == group and not 100 <= row[1] <= 300
        ]
        groups, times, values = zip(*group_rows, strict=True)
        expected += zip(
            groups,
            times,
            values,
            accumulate(values),
            (None, *times[:-1]),
            (*times[1:], None),
            strict=True,
        )
    assert rows_of(result.rows) == expected


def test_with_next_rejects_descending_order(spark):
    with pytest.raises(ValueError, match="ascending"):
        OrderedRows.of(spark.range(3), [desc("id")]).with_next("after", "id")


def test_as_of_join_selects_latest_version_at_end_of_day(spark):
    rng, start = Random(3), datetime(2025, 1, 3)
    versions = [
        (rng.choice(GROUPS[:-1]), start + timedelta(hours=6 * step), step)
        for step in range(60)
    ]
    events = [
        (event_id, rng.choice(GROUPS), date(2025, 1, rng.randrange(1, 25)))
        for event_id in range(200)
    ]
    joined_df = join_as_of_day(
        make_df(spark, events, number="int", key="string", day="date"),
        make_df(spark, versions, key="string", since="timestamp_ntz", price="int"),
        "key",
        "day",
        "since",
    )
    assert rows_of(joined_df, "number", "price") == [
        (
            event_id,
            max(
                (
                    price
                    for version_key, valid_from, price in versions
                    if version_key == key and valid_from.date() <= day
                ),
                default=None,
            ),
        )
        for event_id, key, day in events
    ]


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(1000, leaf) for leaf in range(1001, 1300)]
    edges_df = make_df(
        spark,
        [*chain, *star, (2000, 2001), (2001, 2000), (3000, 3000)],
        a="int",
        b="int",
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(sort_array(collect_list("node")).alias("nodes"))
    )
    assert rows_of(components_df, "nodes") == [
        (list(range(201)),),
        (list(range(1000, 1300)),),
        ([2000, 2001],),
    ]


@pytest.mark.parametrize(("min_baskets", "small_basket"), [(3, 100), (3, 4), (1, 4)])
def test_pair_counts_are_exact_regardless_of_basket_size_threshold(
    spark, min_baskets, small_basket
):
    rng = Random(4)
    baskets = [
        rng.sample(range(40), size)
        for size in (40, 35, 20, 12, 12, 7, 5, *rng.choices([1, 2, 4], k=60))
    ]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    counts = count_frequent_pairs(
        make_df(spark, basket_items * 2, basket="int", item="int"),
        min_baskets,
        small_basket,
    )

    expected = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    assert rows_of(counts.pairs) == sorted(
        (*pair, count) for pair, count in expected.items() if count >= min_baskets
    )
    assert counts.baskets == len(baskets)


def test_oversized_basket_is_not_exploded_into_pairs(spark):
    large_basket_df = spark.range(100_000).select(
        lit(0).alias("basket"), col("id").alias("item")
    )
    small_baskets_df = make_df(
        spark, [(1, 5), (1, 9), (2, 5), (2, 9), (2, 11)], basket="int", item="bigint"
    )
    assert rows_of(
        count_frequent_pairs(large_basket_df.union(small_baskets_df), 3).pairs
    ) == [(5, 9, 3)]


def test_infrequent_items_are_pruned_before_pair_generation(spark, monkeypatch):
    captured_dfs = []
    generate_pairs = pairs._pairs_in_small_baskets
    monkeypatch.setattr(
        pairs,
        "_pairs_in_small_baskets",
        lambda df: captured_dfs.append(df) or generate_pairs(df),
    )
    rows = [
        (basket, item)
        for basket in (1, 2, 3)
        for item in (-1, -2, *range(1000 * basket, 1000 * basket + 150))
    ]
    assert rows_of(
        count_frequent_pairs(make_df(spark, rows, basket="int", item="int"), 3).pairs
    ) == [(-2, -1, 3)]
    assert rows_of(captured_dfs[0], "items") == [([-2, -1],)] * 3
