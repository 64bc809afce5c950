from datetime import date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import Stopped, assert_same_rows
from tillhouse.sources.scratch import Workspace, materialize
from tillhouse.sources.warehouse import (
    ConcurrentModificationError,
    TableLayout,
    TableNotFoundError,
    Warehouse,
)

MONDAY = date(2025, 6, 2)
TUESDAY = date(2025, 6, 3)


def test_failed_release_publishes_no_tables(spark, warehouse):
    warehouse.store("s.a", spark.range(1))
    with pytest.raises(Exception, match="disk on fire"), warehouse.release(
        "doomed"
    ) as release:
        release.replace("s.a", spark.range(5))
        release.replace(
            "s.b",
            spark.range(5).select(
                F.raise_error(F.lit("disk on fire")).cast("int").alias("id")
            ),
        )
    assert warehouse.current().names() == ["s.a"]
    assert warehouse.read("s.a").count() == 1


def test_uncommitted_writes_are_visible_only_within_release(spark, warehouse):
    with warehouse.release("first") as release:
        release.append("s.a", spark.range(2))
        release.append("s.a", spark.range(3))
        assert (release.read("s.a").count(), release.last_write("s.a").count()) == (
            5,
            3,
        )
        with pytest.raises(TableNotFoundError):
            warehouse.read("s.a")
    assert warehouse.read("s.a").count() == 5


def test_overwriting_table_from_itself_preserves_previous_snapshot(spark, warehouse):
    old_df = warehouse.store("s.a", spark.range(3))
    new_df = warehouse.store("s.a", old_df.where("id > 0"))
    assert (old_df.count(), new_df.count()) == (3, 2)


def test_concurrent_releases_conflict_only_on_same_table(spark, warehouse):
    with warehouse.release("slow") as slow_release:
        slow_release.replace("s.a", spark.range(1))
        warehouse.store("s.b", spark.range(2))
    assert warehouse.current().names() == ["s.a", "s.b"]

    with pytest.raises(ConcurrentModificationError, match=r"s\.a"), warehouse.release(
        "loser"
    ) as stale_release:
        stale_release.append("s.a", spark.range(10))
        warehouse.store("s.a", spark.range(3))
    assert warehouse.read("s.a").count() == 3


def test_partition_columns_preserve_order_types_and_nulls(spark, warehouse):
    df = spark.createDataFrame(
        [(MONDAY, "007", 1), (None, "a/b", 2)], "day date, code string, n int"
    )
    stored_df = warehouse.store("s.a", df, TableLayout(partition_by=("day", "code")))
    assert stored_df.dtypes == df.dtypes
    assert_same_rows(stored_df, df)


def test_replace_day_leaves_other_partitions_untouched(spark, warehouse):
    df = spark.createDataFrame([(MONDAY, 1), (TUESDAY, 2)], "day date, n int")
    files = warehouse.store("s.a", df, TableLayout(partition_by=("day",))).inputFiles()
    for replacement_df, expected in (
        (df.withColumn("n", F.lit(9)), [(TUESDAY, 9)]),
        (df.limit(0), []),
    ):
        with warehouse.release("redo") as release:
            release.replace_day("s.a", replacement_df, "day", TUESDAY)
        assert_same_rows(warehouse.read("s.a"), [(MONDAY, 1), *expected])
    assert warehouse.read("s.a").inputFiles() == [
        file for file in files if str(MONDAY) in file
    ]


def test_replace_day_on_adopted_table_requires_compaction(spark, warehouse, tmp_path):
    df = spark.createDataFrame([(MONDAY, 1), (TUESDAY, 2)], "day date, n int")
    df.write.parquet(str(tmp_path / "older"))
    with warehouse.release("adopt") as release:
        release.create(
            "s.a",
            df.schema,
            TableLayout(partition_by=("day",)),
            adopt=str(tmp_path / "older"),
        )
        release.append("s.a", df)
        with pytest.raises(ValueError, match="compact it first"):
            release.replace_day("s.a", df, "day", TUESDAY)
    warehouse.compact("s.a")
    assert len(warehouse.read("s.a").inputFiles()) == 2
    with warehouse.release("redo") as release:
        release.replace_day("s.a", df, "day", TUESDAY)
    assert_same_rows(warehouse.read("s.a"), [(MONDAY, 1), (MONDAY, 1), (TUESDAY, 2)])


def test_consumer_offset_is_saved_only_when_release_commits(spark, warehouse):
    warehouse.store("s.a", spark.range(1))
    with warehouse.release("read and add") as release:
        assert release.take_unread("s.a", "me").count() == 1
        release.append("s.a", spark.range(2))
    with pytest.raises(Stopped), warehouse.release("doomed") as release:
        release.take_unread("s.a", "me")
        raise Stopped
    with warehouse.release("read again") as release:
        assert release.take_unread("s.a", "me").count() == 2
        assert release.take_unread("s.a", "me") is None
        assert release.take_unread("s.a", "somebody else").count() == 3


def test_compaction_preserves_unread_rows_per_consumer(spark, warehouse):
    with warehouse.release("fill and read") as release:
        for row_count, reader in (
            (1, "slow"),
            (2, None),
            (4, "middling"),
            (8, "quick"),
        ):
            release.append("s.a", spark.range(row_count))
            if reader:
                release.take_unread("s.a", reader)
    warehouse.compact("s.a")
    with warehouse.release("read on") as release:
        assert (
            len(release.folders("s.a")) == 3
            and release.take_unread("s.a", "quick") is None
        )
        assert [
            release.take_unread("s.a", reader).count()
            for reader in ("middling", "slow", "new")
        ] == [8, 14, 15]


def test_current_returns_latest_release(warehouse):
    for release_number in range(20):
        with warehouse.release("count") as release:
            release.marks["count"] = release_number
        assert warehouse.current().marks == {"count": release_number}


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.store("s.a", spark.range(1))
    with pytest.raises(ValueError, match="columns"), warehouse.release(
        "retype"
    ) as release:
        release.append("s.a", spark.range(1).select(F.col("id").cast("string")))


def test_bucketed_table_supports_special_characters_in_path(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's 100% é"))
    for df in (spark.range(20), spark.range(0)):
        assert_same_rows(
            warehouse.store("s.a", df, TableLayout(bucket_by="id", buckets=4)), df
        )


def test_catalog_views_reflect_last_exposed_release(spark, warehouse):
    df = spark.createDataFrame(
        [(datetime(2025, 6, 1), 1), (None, 2)], "month timestamp_ntz, n int"
    )
    for published_df in (df, df.where("n = 2"), df.limit(0)):
        warehouse.store(
            "exposed.months", published_df, TableLayout(partition_by=("month",))
        )
        warehouse.current().expose("exposed")
        other_session_df = spark.newSession().table("exposed.months")
        assert other_session_df.dtypes == df.dtypes
        assert_same_rows(other_session_df, published_df)


def test_folders_expire_only_when_unreferenced_by_retained_releases(spark, warehouse):
    daily_df = spark.createDataFrame([(MONDAY, 1), (TUESDAY, 2)], "day date, n int")
    warehouse.store("s.days", daily_df, TableLayout(partition_by=("day",)))
    warehouse.store("s.a", spark.range(1))
    (replaced_folder,) = warehouse.current().folders("s.a")
    with warehouse.release("replace a table and a day") as release:
        release.replace("s.a", spark.range(2))
        release.replace_day("s.days", daily_df, "day", TUESDAY)
    assert warehouse.expired_folders(keep_releases=2) == []
    assert warehouse.expired_folders(keep_releases=1) == [str(replaced_folder)]
    assert replaced_folder.exists()


def test_uncommitted_folders_expire_after_job_ends(spark, warehouse):
    with pytest.raises(Stopped), warehouse.release("doomed") as release:
        release.replace("s.a", spark.range(1))
        uncommitted_folders = [str(folder) for folder in release.folders("s.a")]
        assert warehouse.expired_folders(keep_releases=1) == []
        assert (
            warehouse.expired_folders(keep_releases=1, longest_job=timedelta(0))
            == uncommitted_folders
        )
        raise Stopped
    assert warehouse.expired_folders(keep_releases=1) == uncommitted_folders


def test_workspace_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    materialized_df = materialize(spark.range(3))
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with Workspace(spark) as workspace:
        files = [
            Path(urlparse(file).path)
            for file in workspace.keep(spark.range(3)).inputFiles()
        ]
        assert files and all(
            file.exists() and file.is_relative_to(urlparse(root).path) for file in files
        )
    assert not any(file.exists() for file in files)
    assert materialized_df.count() == 3


def test_workspace_requires_checkpoint_dir_on_cluster():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        Workspace(cluster)


@pytest.mark.parametrize(
    ("settings", "codec"),
    [({}, "zstd"), ({"spark.sql.parquet.compression.codec": "gzip"}, "gz")],
)
def test_compression_defaults_to_zstd_unless_configured(
    spark, warehouse, configure, settings, codec
):
    configure(settings)
    df = spark.range(5)
    bucketed_layout = TableLayout(bucket_by="id", buckets=2)
    for stored_df in (
        warehouse.store("s.a", df),
        warehouse.store("s.b", df, bucketed_layout),
        materialize(df),
    ):
        assert {file.split(".")[-2] for file in stored_df.inputFiles()} == {codec}
        assert_same_rows(stored_df, df)
