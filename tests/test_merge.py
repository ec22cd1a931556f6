from datetime import date, datetime
from decimal import Decimal
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tests.comparing import rows_of
from tillhouse.cleaning.rules import SALES
from tillhouse.frames import create_local_df
from tillhouse.operators import key_sets
from tillhouse.storage.monthly import EPOCH_DATE, read_days, read_since
from tillhouse.storage.tables import Table, Warehouse, read_tables
from tillhouse.warehouse import loads, merge
from tillhouse.warehouse.layout import read_sales, write_fact_by_month
from tillhouse.warehouse.loads import draft_sales, load_sales_fact, only_if_newer
from tillhouse.warehouse.prices import restate_costs
from tillhouse.warehouse.schema import DIM_PRODUCTS, FCT_SALES

SALE = {
    "store_id": "S1",
    "product_id": "P1",
    "quantity": 1,
    "unit_price": Decimal("1.05"),
    "total_amount": Decimal(1),
}


def load(warehouse, version=1, guard=None, **month_by_sale_id):
    """Upsert one sale per ``sale_id=month`` keyword argument, dated in that month of 2025."""
    rows = [
        SALE
        | {
            "sale_id": sale_id,
            "sale_date": date(2025, month, 15),
            "updated_at": datetime(2025, 12, version),
        }
        for sale_id, month in month_by_sale_id.items()
    ]
    return draft_sales(
        warehouse,
        create_local_df(warehouse.spark, rows, SALES.schema),
        len(rows),
        guard=guard,
    ).publish()


@pytest.mark.parametrize("few_keys", [merge.FEW_KEYS, 0])
def test_upsert_rewrites_only_files_with_updated_sales(
    warehouse, many_partitions, monkeypatch, few_keys
):
    monkeypatch.setattr(merge, "FEW_KEYS", few_keys)
    first_load = load(warehouse, alone=1, moved=2, neighbour=2, far=3)
    second_load = load(warehouse, alone=3, moved=4, new=3)

    assert (second_load.inserted, second_load.updated) == (1, 2)
    month_by_sale_id = dict(
        rows_of(warehouse.read(FCT_SALES).select("sale_id", F.month("sale_date")))
    )
    assert month_by_sale_id == {
        "alone": 3,
        "moved": 4,
        "neighbour": 2,
        "far": 3,
        "new": 3,
    }
    assert second_load.draft.partitions == ["2025-02-01", "2025-03-01", "2025-04-01"]
    retained_files = set(first_load.read().inputFiles()) & set(
        second_load.read().inputFiles()
    )
    unchanged_df = first_load.read().where("sale_id IN ('neighbour', 'far')")
    assert retained_files == {
        file for (file,) in rows_of(unchanged_df.select(input_file_name()))
    }

    old_keys, new_keys = (
        dict(rows_of(result.read(), "sale_id", "sale_key"))
        for result in (first_load, second_load)
    )
    assert new_keys.pop("new") > max(old_keys.values()) and new_keys == old_keys


def test_upsert_is_idempotent(warehouse):
    first_load = load(warehouse, a=1, b=2)
    second_load = load(warehouse, a=1, b=2)
    assert (second_load.inserted, second_load.updated) == (0, 2)
    assert rows_of(second_load.read()) == rows_of(first_load.read())
    assert sorted(second_load.read().inputFiles()) == sorted(
        first_load.read().inputFiles()
    )


def test_single_update_rewrites_one_file_in_month_partition(
    spark, warehouse, many_partitions
):
    sales = [
        SALE
        | {
            "sale_id": f"T{i}",
            "sale_date": date(2025, 5, 1 + i % 4),
            "updated_at": datetime(2025, 6, 1),
        }
        for i in range(400)
    ]
    before_df = (
        draft_sales(warehouse, create_local_df(spark, sales, SALES.schema), len(sales))
        .publish()
        .read()
    )
    sales[0] |= {"sale_date": date(2025, 5, 20)}
    result = draft_sales(
        warehouse, create_local_df(spark, sales, SALES.schema), len(sales)
    ).publish()

    assert (
        len(before_df.inputFiles()) == 8
        and len({*before_df.inputFiles()} - {*result.read().inputFiles()}) == 1
    )
    assert {day for (day,) in rows_of(result.draft.written(), "sale_date")} == {
        date(2025, 5, 1),
        date(2025, 5, 20),
    }
    assert dict(rows_of(result.read(), "sale_id", "sale_date")) == {
        sale["sale_id"]: sale["sale_date"] for sale in sales
    }
    assert len(warehouse.unused_paths()) == 1


def test_update_condition_applies_only_strictly_newer_records(warehouse):
    load(warehouse, version=1, older=1, absent=1)
    load(warehouse, version=2, same_age=1)
    result = load(warehouse, version=2, guard=only_if_newer, older=5, same_age=5, new=5)
    assert rows_of(
        result.read_with_actions().select("sale_id", F.month("sale_date"), "action")
    ) == [
        ("absent", 1, "untouched"),
        ("new", 5, "inserted"),
        ("older", 5, "updated"),
        ("same_age", 1, "stale"),
    ]


def test_fallback_costs_are_restated_once_the_product_is_known(spark, warehouse):
    before_df = load(warehouse, a=1).read()
    assert rows_of(before_df, "cost_amount", "profit_amount") == [
        (Decimal("0.74"), Decimal("0.27"))
    ]

    products_df = spark.sql("SELECT 'P1' AS product_id, 0.40 AS cost_price")
    assert restate_costs(warehouse.table(FCT_SALES), products_df).count() == 1
    after_df = warehouse.read(FCT_SALES)
    assert rows_of(after_df, "cost_amount", "profit_amount") == [
        (Decimal("0.40"), Decimal("0.60"))
    ]
    assert rows_of(after_df.drop("cost_amount", "profit_amount")) == rows_of(
        before_df.drop("cost_amount", "profit_amount")
    )
    assert restate_costs(warehouse.table(FCT_SALES), products_df).isEmpty()


def test_date_filters_prune_month_partitions(warehouse):
    fact_table = load(warehouse, a=1, b=2, c=3).draft
    days = [
        (day - EPOCH_DATE).days + 1
        for day in (date(2025, 2, 15), date(2025, 3, 14), date.max)
    ]
    single_day_df = read_sales(fact_table, date(2025, 3, 15), date(2025, 3, 15))
    for filtered_df in (
        read_since(fact_table, date(2025, 2, 16)),
        read_days(fact_table, days),
        single_day_df,
    ):
        assert rows_of(filtered_df, "sale_id") == [("c",)]
        assert not any("2025-01" in file for file in filtered_df.inputFiles())


def assert_sorted_by_date_and_store(fact_df):
    for file in fact_df.inputFiles():
        sort_keys = pq.ParquetFile(urlparse(file).path).read(["sale_date", "store_id"])
        assert sort_keys == sort_keys.sort_by(
            [("sale_date", "ascending"), ("store_id", "ascending")]
        )


def test_rewriting_fact_table_preserves_rows_and_sorts_files(
    spark, awkward_dir, warehouse
):
    for _ in range(2):
        write_fact_by_month(spark, awkward_dir, warehouse.folder)
    assert rows_of(warehouse.read(FCT_SALES)) == rows_of(
        *read_tables(spark, awkward_dir, FCT_SALES)
    )
    assert_sorted_by_date_and_store(warehouse.read(FCT_SALES))


def test_load_writes_sorted_files(spark, awkward_dir):
    assert_sorted_by_date_and_store(load_sales_fact(spark, awkward_dir))


def test_task_retry_writes_and_counts_rows_exactly_once(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    df = spark.range(0, 30_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    draft = warehouse.table(Table("numbers")).draft(df)
    assert draft.measures["rows"] == draft.read().count() == 30_000


@pytest.fixture
def gathered(monkeypatch):
    """Capture the DataFrames that writes shuffle through ``Table.gather``."""
    shuffled_dfs, original_gather = [], Table.gather
    monkeypatch.setattr(
        Table,
        "gather",
        lambda table, df, *args: shuffled_dfs.append(df)
        or original_gather(table, df, *args),
    )
    return shuffled_dfs


def test_unchanged_rows_in_large_file_are_rewritten_without_shuffle(
    warehouse, monkeypatch, gathered
):
    monkeypatch.setattr(merge, "SMALL_FILE_BYTES", 0)
    load(warehouse, a=1, b=1, c=1)
    after_df = load(warehouse, a=2, b=1).read()
    assert rows_of(after_df.select("sale_id", F.month("sale_date"))) == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
    ]
    assert rows_of(gathered[-1], "sale_id") == [("a",)]


@pytest.mark.parametrize(
    ("most_words", "most_shuffled"), [(key_sets.MOST_WORDS, 200), (1, 9000)]
)
def test_large_key_set_matches_exactly_regardless_of_filter_saturation(
    spark, monkeypatch, most_words, most_shuffled
):
    monkeypatch.setattr(key_sets, "MOST_WORDS", most_words)
    key_set = key_sets.KeySet(spark.range(0, 10_000, 10), 1000, are_few=False)
    df = spark.range(10_000)
    unshuffled_rows, shuffled_rows = map(rows_of, key_set.others(df))
    assert sorted(rows_of(key_set.matching(df))) == [(i,) for i in range(0, 10_000, 10)]
    assert sorted(unshuffled_rows + shuffled_rows) == [
        (i,) for i in range(10_000) if i % 10
    ]
    assert len(shuffled_rows) <= most_shuffled


@pytest.mark.parametrize(("most_costs", "is_shuffled"), [(1, False), (0, True)])
def test_cost_lookup_shuffles_sales_only_above_broadcast_threshold(
    spark, warehouse, many_partitions, monkeypatch, capsys, most_costs, is_shuffled
):
    monkeypatch.setattr(loads, "MOST_BROADCAST_COSTS", most_costs)
    monkeypatch.setattr(
        loads,
        "draft_upsert",
        lambda target, costed_df, *args, **kwargs: costed_df.explain(),
    )
    products_df = create_local_df(
        spark, [{"product_id": "P1", "cost_price": Decimal(1)}], DIM_PRODUCTS.schema
    )
    draft_sales(
        warehouse,
        create_local_df(spark, [SALE | {"sale_id": "a"}], SALES.schema),
        1,
        products_df,
    )
    assert ("hashpartitioning" in capsys.readouterr().out) == is_shuffled


def test_data_files_use_zstd_compression(warehouse):
    (file,) = load(warehouse, a=1).read().inputFiles()
    assert (
        pq.ParquetFile(urlparse(file).path).metadata.row_group(0).column(0).compression
        == "ZSTD"
    )


def test_row_file_lookup_does_not_use_regex(warehouse, capsys):
    fact_table = load(warehouse, a=1, b=2).draft
    fact_table.read_located().explain()
    assert "regexp" not in capsys.readouterr().out
    assert rows_of(
        fact_table.read(
            [dict(rows_of(fact_table.read_located(), "sale_id", "file"))["b"]]
        ),
        "sale_id",
    ) == [("b",)]


@pytest.mark.parametrize(
    ("filed_by", "shuffled"), [("sale_date", 1), ("sale_key", 121)]
)
def test_initial_table_is_shuffled_only_if_not_clustered_by_month(
    spark, tmp_path, set_conf, gathered, filed_by, shuffled
):
    set_conf("spark.sql.files.maxPartitionBytes", "1m")  # Read one file per task
    sales = [
        SALE
        | {"sale_id": f"T{i}", "sale_key": i, "sale_date": date(2024, 1 + i % 12, 1)}
        for i in range(120)
    ]
    initial_df = create_local_df(
        spark, sales, FCT_SALES.opening_schema
    ).repartitionByRange(6, filed_by)
    initial_df.write.parquet(f"{tmp_path}/fct_sales.parquet")
    assert load(Warehouse(spark, str(tmp_path)), new=1).read().count() == 121
    assert gathered[-1].count() == shuffled
