import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, upper, when
from orderlake.sinks.files import SharedPath
from orderlake.sinks.journals import KeyedTable, LogTable
from orderlake.sinks.scratch import Scratch
from orderlake.sinks.table import ConcurrentModificationError, Table
from tests.comparison import rows_of

SCHEMA = {"day": "date", "name": "string"}
MONDAY = date(2024, 7, 1)
TUESDAY = date(2024, 7, 2)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "day date, name string")


@pytest.fixture
def open_table(spark, tmp_path, rows):
    def load_table(version=None):
        return Table(spark, str(tmp_path / "a table"), SCHEMA, "day", version)

    assert load_table().append(rows((MONDAY, "a"), (TUESDAY, "b"), (None, "c"))) == 3
    return load_table


def names(df):
    return "".join(name for (name,) in rows_of(df, "name"))


def test_read_prunes_partitions(open_table):
    assert names(open_table().read([MONDAY, None])) == "ac"
    assert all(
        "day=2024-07-01" in file for file in open_table().read([MONDAY]).inputFiles()
    )
    assert open_table().read([]).dtypes == list(SCHEMA.items())


def test_partition_can_be_overwritten_from_itself_or_with_no_rows(open_table):
    table = open_table()
    table.replace(
        [MONDAY, TUESDAY], table.read([MONDAY]).withColumn("name", upper("name"))
    )
    assert names(open_table().read()) == "Ac"
    assert names(open_table().read_since(1)) == "A"
    assert names(open_table(version=1).read()) == "abc"


def test_partition_delete_is_idempotent(open_table):
    for _ in range(2):
        open_table().delete([MONDAY])
    assert (open_table().version, names(open_table().read())) == (2, "bc")


def test_failed_write_leaves_table_unchanged(open_table, rows):
    raise_on_y = when(col("name") == "y", raise_error("stop")).otherwise(col("name"))
    failing_df = rows((MONDAY, "x"), (TUESDAY, "y")).withColumn("name", raise_on_y)
    with pytest.raises(Exception, match="stop"):
        open_table().replace([MONDAY, TUESDAY], failing_df)
    assert names(open_table().read()) == "abc"


def test_concurrent_writes_to_different_partitions_succeed(open_table, rows):
    stale_writer = open_table()
    first_writer = open_table()
    first_writer.append(rows((TUESDAY, "q")), based_on=[TUESDAY])
    stale_writer.replace([MONDAY], rows((MONDAY, "s")))
    assert names(open_table().read()) == "bcqs"


def test_conflicting_write_to_same_partition_is_rejected(open_table, rows):
    stale_writer = open_table()
    first_writer = open_table()
    first_writer.append(rows((MONDAY, "q")))
    with pytest.raises(ConcurrentModificationError):
        stale_writer.append(rows((MONDAY, "q")), based_on=[MONDAY])
    with pytest.raises(ConcurrentModificationError):
        stale_writer.replace([MONDAY], rows())
    assert names(open_table().read()) == "abcq"


def test_compaction_preserves_concurrent_appends(open_table, rows):
    first_compactor = open_table()
    second_compactor = open_table()
    appender = open_table()
    appender.append(rows((MONDAY, "q")))
    first_compactor.replace((), rows((MONDAY, "A")), tidied=[MONDAY])
    with pytest.raises(ConcurrentModificationError):
        second_compactor.replace((), rows((MONDAY, "A")), tidied=[MONDAY])
    assert names(open_table().read()) == "Abcq"


def test_unreferenced_folders_are_listed_but_not_deleted(open_table):
    open_table().delete([MONDAY])
    (unused_folder,) = open_table().unused_folders()
    assert unused_folder.endswith("day=2024-07-01") and Path(unused_folder).is_dir()
    assert open_table().unused_folders(keep_versions=2) == []


def test_log_compaction_preserves_rows_from_interleaved_writers(spark, tmp_path, rows):
    writers = [LogTable(spark, str(tmp_path), SCHEMA, fold_after=2) for _ in range(2)]
    for index, name in enumerate("aabcdef"):
        writers[index % 2].append(rows((MONDAY, name)))
    assert names(LogTable(spark, str(tmp_path), SCHEMA).read()) == "aabcdef"
    assert len(Table(spark, str(tmp_path), SCHEMA).folders) <= 2


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, tmp_path, rows):
    expected = {}
    for day, name in [
        (MONDAY, "z"),
        (TUESDAY, "y"),
        (MONDAY, "b"),
        (MONDAY, "a"),
        (TUESDAY, None),
    ]:
        table = KeyedTable(
            spark, str(tmp_path), SCHEMA, ["day"], bucket=col("day"), fold_after=2
        )
        table.upsert(rows((day, name)))
        expected[day] = name
        assert rows_of(table.read()) == rows_of(expected.items())


def test_compaction_rewrites_only_changed_bucket(spark, tmp_path, rows):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["day"], bucket=col("day"), fold_after=1
    )
    table.upsert(rows((MONDAY, "a"), (TUESDAY, "b")))
    unchanged_files = table.read(["2024-07-02"]).inputFiles()
    table.upsert(rows((MONDAY, "c")))
    assert (
        len(table.read(["2024-07-01"]).inputFiles()) == 1
        and table.read(["2024-07-02"]).inputFiles() == unchanged_files
    )


def test_latest_version_is_readable_after_old_versions_expire(
    open_table, rows, tmp_path
):
    for name in "de":
        open_table().append(rows((MONDAY, name)))
    (tmp_path / "a table/versions/1.txt").unlink()
    assert (open_table().version, names(open_table().read())) == (3, "abcde")
    assert open_table().unused_folders(keep_versions=3) == []


def test_concurrent_file_creation_succeeds_for_exactly_one_writer(
    spark, tmp_path, monkeypatch
):
    original_exists = SharedPath.exists

    def delayed_exists(path):
        result = original_exists(path)
        time.sleep(0.1)
        return result

    monkeypatch.setattr(SharedPath, "exists", delayed_exists)
    with ThreadPoolExecutor(4) as pool:
        succeeded = list(
            pool.map(
                lambda text: SharedPath(spark, tmp_path).add_file("1.txt", text), "abcd"
            )
        )
    assert (
        sum(succeeded) == 1
        and (tmp_path / "1.txt").read_text() == "abcd"[succeeded.index(True)]
    )
    assert SharedPath(spark, tmp_path).names() == ["1.txt"]


def test_stale_temp_file_does_not_block_writers(spark, tmp_path):
    (stale_file := tmp_path / "_draft-1.txt-old").touch()
    os.utime(stale_file, (0, 0))
    assert SharedPath(spark, tmp_path).add_file("1.txt", "new")


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    other_df = Scratch(spark).keep(spark.range(2))
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert Path(str(scratch)).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(str(scratch)).exists()
    assert other_df.count() == 2


def test_materializing_leaves_session_config_unchanged(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    Scratch(spark).keep(spark.range(3))
    assert spark.conf.get(config_key) == original_value


def test_scratch_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Scratch(SimpleNamespace(conf={}, sparkContext=spark_context))
