from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from tests.comparing import rows_of
from tillhouse.frames import create_local_df
from tillhouse.storage.scratch import materialize, released_scratch, get_shared_dir
from tillhouse.storage.tables import (
    SEED_PART,
    Partitioning,
    Table,
    VersionManifest,
    VersionLog,
    Warehouse,
    read_tables,
)

FRUIT_TABLE = Table(
    "fruit",
    {"name": "string", "colour": "string"},
    partitioning=Partitioning("shade", "colour"),
)


def make_fruit_df(spark, **colours):
    return create_local_df(
        spark,
        [{"name": name, "colour": colour} for name, colour in colours.items()],
        FRUIT_TABLE.schema,
    )


def test_draft_is_visible_only_after_publish(spark, warehouse):
    warehouse.replace(FRUIT_TABLE, make_fruit_df(spark, apple="red"))
    previous_df = warehouse.read(FRUIT_TABLE)
    draft = warehouse.table(FRUIT_TABLE).draft(make_fruit_df(spark, lime="green"))
    assert rows_of(warehouse.read(FRUIT_TABLE)) == [("apple", "red")]

    draft.publish(reason="season")
    assert rows_of(warehouse.read(FRUIT_TABLE)) == [("lime", "green")]
    assert warehouse.table(FRUIT_TABLE).notes == {"reason": "season"}
    assert rows_of(previous_df) == [("apple", "red")]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    stored_df = warehouse.replace(FRUIT_TABLE, make_fruit_df(spark, apple="red"))
    with pytest.raises(Exception, match="rotten"):
        warehouse.replace(
            FRUIT_TABLE, stored_df.withColumn("name", raise_error("rotten"))
        )
    assert rows_of(warehouse.read(FRUIT_TABLE)) == [("apple", "red")]


def test_second_concurrent_commit_is_rejected(spark, warehouse):
    first, second = (
        warehouse.table(FRUIT_TABLE).draft(make_fruit_df(spark, apple=colour))
        for colour in ("red", "green")
    )
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()
    assert rows_of(warehouse.read(FRUIT_TABLE)) == [("apple", "red")]


def test_partition_overwrite_preserves_files_in_other_partitions(spark, warehouse):
    before = (
        warehouse.table(FRUIT_TABLE)
        .draft(make_fruit_df(spark, apple="red", lime="green"))
        .publish()
    )
    after = before.draft(
        make_fruit_df(spark, cherry="red", kiwi="green"), replacing=["red"]
    ).publish()

    assert rows_of(warehouse.read(FRUIT_TABLE)) == [
        ("cherry", "red"),
        ("kiwi", "green"),
        ("lime", "green"),
    ]
    assert set(before.read(["green"]).inputFiles()) < set(
        after.read(["green"]).inputFiles()
    )
    assert warehouse.unused_paths() == [
        f"{before.folder}/{path}" for path in before.version.folders["red"]
    ]
    assert warehouse.unused_paths(timedelta(hours=1)) == []


def test_expire_deletes_only_current_run_files_past_retention(spark, warehouse):
    previous_run_df = Warehouse(spark, folder=warehouse.folder).replace(
        FRUIT_TABLE, make_fruit_df(spark, apple="red")
    )
    warehouse.replace(FRUIT_TABLE, make_fruit_df(spark, cherry="red", lime="green"))
    warehouse.table(FRUIT_TABLE).draft(
        make_fruit_df(spark, plum="red"), replacing=["red"]
    ).publish()
    unpublished = warehouse.table(FRUIT_TABLE).draft(make_fruit_df(spark, kiwi="green"))

    assert warehouse.expire(timedelta(hours=1)) == {}
    assert warehouse.expire(timedelta())["fruit"]["files"] == 1
    assert warehouse.expire(timedelta()) == {}
    on_disk_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{warehouse.folder}/fruit/data"
    )
    assert rows_of(on_disk_df) == rows_of(
        previous_run_df.union(warehouse.read(FRUIT_TABLE)).union(unpublished.read())
    )
    assert rows_of(on_disk_df, "name") == [("apple",), ("kiwi",), ("lime",), ("plum",)]


def test_finds_latest_version_for_any_log_length(spark, tmp_path):
    version_log = VersionLog(spark, str(tmp_path))
    for version in range(18):
        assert version_log.latest_number() == version
        version_log.create(VersionManifest(version + 1))


def test_seed_table_is_read_in_place_and_never_modified(spark, tmp_path):
    seed_dir = tmp_path / "opening"
    make_fruit_df(spark, apple="red").write.parquet(str(seed_dir / "fruit.parquet"))
    seed_files = sorted(seed_dir.rglob("*"))
    table = Warehouse(spark, str(seed_dir)).table(FRUIT_TABLE)

    appended = table.draft_append(make_fruit_df(spark, cherry="red")).publish()
    file_by_name = dict(rows_of(appended.read_located(), "name", "file"))
    assert file_by_name["apple"] == SEED_PART
    assert (
        appended.read([file_by_name["cherry"]]).inputFiles()
        == appended.read(["red"]).inputFiles()
    )
    assert appended.draft(
        appended.read([SEED_PART]), replacing=[SEED_PART]
    ).partitions == ["red"]
    assert sorted(seed_dir.rglob("*")) == seed_files


def test_missing_table_or_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="fruit"):
        read_tables(spark, str(tmp_path), FRUIT_TABLE)
    with pytest.raises(FileNotFoundError, match="typo"):
        Warehouse(spark, str(tmp_path / "typo"))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())
        for file in files
    )


def test_released_scratch_deletes_only_files_created_in_scope(spark):
    existing_df = materialize(spark.range(5))
    with released_scratch():
        files = materialize(existing_df).inputFiles()
    assert existing_df.count() == 5 and not any(
        Path.from_uri(file).exists() for file in files
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
