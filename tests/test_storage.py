"""Test table storage, views and the shared scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from filmlake.jobs.parallel import run_concurrently
from filmlake.storage.files import Folder, ManagedFolder
from filmlake.storage.namespace import Namespace, open_namespace
from filmlake.storage.scratch import Scratch, shared_folder
from tests.support import local_path, collect_sorted


def test_replace_applies_declared_schema(spark, namespace):
    df = spark.sql("SELECT '1.5' AS gross, 7 AS id, 'unused' AS other")
    stored_df = namespace.replace(
        "films", df, {"id": "bigint", "gross": "decimal(38,9)"}
    )
    assert stored_df.dtypes == [("id", "bigint"), ("gross", "decimal(38,9)")]
    assert collect_sorted(spark.table(f"{namespace.name}.films")) == [(7, 1.5)]


def test_create_raises_if_table_exists(spark, namespace):
    namespace.create("numbers", spark.range(1))
    with pytest.raises(ValueError, match="already exists"):
        namespace.create("numbers", spark.range(2))


def test_replace_can_read_from_same_table_and_updates_views(spark, namespace):
    original_df = namespace.replace("numbers", spark.range(3))
    namespace.publish_view(
        "v_total", f"SELECT sum(id) AS total FROM {namespace.qualified('numbers')}"
    )
    namespace.replace("numbers", original_df.selectExpr("id * 10 AS id"))
    assert collect_sorted(namespace.read("v_total")) == [(30,)]
    namespace.replace(
        "numbers", original_df.selectExpr("id + 1 AS id", "'new' AS added")
    )
    assert collect_sorted(namespace.read("v_total")) == [(6,)]
    assert collect_sorted(original_df) == [(0,), (1,), (2,)]


def test_failed_write_is_not_visible_even_without_metastore(spark, namespace):
    namespace.replace("numbers", spark.range(2), labels={"attempt": 1})
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "if(id < 99, id, raise_error('stop'))"
    )
    with pytest.raises(PySparkException, match="stop"):
        namespace.replace("numbers", failing_df.toDF("id"), labels={"attempt": 2})
    assert collect_sorted(namespace.read("numbers")) == [(0,), (1,)]

    reopened = Namespace(spark, f"{namespace.name}_reopened", namespace.folder.path)
    assert collect_sorted(reopened.read("numbers")) == [(0,), (1,)]
    assert reopened.receipt("numbers").labels == {"attempt": 1}


def test_committed_write_is_visible_when_catalog_registration_fails(
    spark, namespace, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    namespace.replace("numbers", spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(namespace, "_register", raise_connection_error)
        namespace.replace("numbers", spark.range(2), labels={"batch_id": 7})
    assert (namespace.receipt("numbers").labels, namespace.read("numbers").count()) == (
        {"batch_id": 7},
        2,
    )


def test_replace_with_part_commits_valid_rows_on_context_exit(spark, namespace):
    df = spark.range(3).withColumn("why", F.lit("zero"))
    with namespace.replace_with_part("good", df, F.col("id") > 0, {"id": "bigint"}) as (
        valid_df,
        rejected_df,
    ):
        assert (
            valid_df.count(),
            collect_sorted(rejected_df),
            namespace.has("good"),
        ) == (2, [(0, "zero")], False)
    assert collect_sorted(namespace.read("good")) == [(1,), (2,)]
    with namespace.replace_with_part(
        "good", df.filter("id = 2"), F.col("id") > 0, {"id": "bigint"}
    ) as (_, rejected_df):
        assert collect_sorted(rejected_df) == []
    assert collect_sorted(namespace.read("good")) == [(2,)]


def test_linked_table_is_read_only(spark, namespace, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "theirs"))
    namespace.link("numbers", str(tmp_path / "theirs"), {"id": "bigint"})
    with pytest.raises(ValueError, match="cannot append"):
        namespace.append("numbers", spark.range(1))
    assert namespace.read("numbers").count() == 2


def test_opening_up_to_date_namespace_does_not_reregister_tables(
    spark, namespace, monkeypatch
):
    namespace.replace("numbers", spark.range(1))
    namespace.publish_view(
        "v_numbers", f"SELECT * FROM {namespace.qualified('numbers')}"
    )
    monkeypatch.setattr(
        Namespace, "_register", lambda *_: pytest.fail("the table was registered again")
    )
    assert Namespace(spark, namespace.name).read("v_numbers").count() == 1


def test_discard_superseded_only_deletes_versions_from_current_run(spark, namespace):
    previous_run_df = namespace.replace("numbers", spark.range(1))
    current_namespace = Namespace(spark, namespace.name, namespace.folder.path)
    for n_rows in (2, 3, 4):
        current_namespace.replace("numbers", spark.range(n_rows))
    current_namespace.discard_superseded("numbers", keep=0)
    assert len((namespace.folder / "numbers").names()) == 2
    assert (previous_run_df.count(), current_namespace.read("numbers").count()) == (
        1,
        4,
    )


def test_names_and_locations_are_validated(spark, namespace, tmp_path):
    with pytest.raises(ValueError, match="not a name"):
        namespace.replace("../elsewhere", spark.range(1))
    with pytest.raises(ValueError, match="is stored at"):
        Namespace(spark, namespace.name, str(tmp_path))
    assert (
        open_namespace(spark, namespace.name, "unused").folder.path
        == namespace.folder.path
    )


def test_location_supports_spaces_and_quotes(spark, tmp_path):
    for n_rows in (1, 2):
        namespace = Namespace(spark, "odd_location", str(tmp_path / "it's 100% here"))
        assert namespace.replace("numbers", spark.range(n_rows)).count() == n_rows
    assert [path.name for path in tmp_path.iterdir()] == ["it's 100% here"]


def test_replace_rejects_managed_table(spark, namespace):
    spark.range(1).write.saveAsTable(namespace.qualified("managed"))
    for df in (spark.range(2), spark.range(2).toDF("other")):
        with pytest.raises(ValueError, match="not an external table"):
            namespace.replace("managed", df)
    assert namespace.read("managed").count() == 1


def test_scratch_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    shared_dir = local_path(shared_folder(spark))
    assert str(shared_dir) == spark.conf.get("spark.checkpoint.dir")
    initial_paths = set(shared_dir.iterdir())
    with Scratch(spark, "test") as scratch:
        assert scratch.save(spark.range(3)).count() == 3
        assert len(set(shared_dir.iterdir()) - initial_paths) == 1
    assert set(shared_dir.iterdir()) == initial_paths


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(FileExistsError):
        ManagedFolder(Folder(spark, str(tmp_path)), "theirs")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    assert run_concurrently(spark, [spark.range(2).count, spark.range(1).count]) == [
        2,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append(spark.range(5).count())]
        )
    assert completed == [5]
