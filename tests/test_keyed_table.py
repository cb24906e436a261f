from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql.types import StructType

from plugbook.settings import BUCKET_BYTES
from plugbook.sources.folder import Folder
from plugbook.sources.keyed_table import KeyedTable
from plugbook.sources.publishing import IncompleteWriteError
from plugbook.sources.table import BatchMarker, Table
from plugbook.workspace import create_local_frame
from tests.comparison import assert_same_rows
from tests.faults import failing_rename

SCHEMA = "key bigint, value string"
INITIAL_VALUES = dict.fromkeys([None, *range(200)], "start")


@pytest.fixture
def keyed(spark, tmp_path) -> KeyedTable:
    keyed = KeyedTable(
        Table.create(spark, str(tmp_path), StructType.fromDDL(SCHEMA)), ["key"]
    )
    upsert(keyed, INITIAL_VALUES)
    return keyed


def upsert(
    keyed: KeyedTable, values_by_key: dict, marker: BatchMarker | None = None
) -> None:
    keyed.upsert(
        create_local_frame(keyed.table.spark, values_by_key.items(), SCHEMA), marker
    )


def read_via_sql(keyed: KeyedTable) -> list:
    return keyed.table.spark.sql(f"SELECT * FROM {keyed.table.name}").collect()


def bucket_paths(files) -> set[str]:
    return {re.search(r"by-key-\d+/bucket=\d+", file)[0] for file in files}


def test_single_key_upsert_and_lookup_touch_one_bucket(spark, keyed):
    files_before = set(keyed.read().inputFiles())
    upsert(keyed, {7: "new"})
    assert (
        len(bucket_paths(files_before)),
        len(bucket_paths(files_before ^ set(keyed.read().inputFiles()))),
    ) == (8, 1)
    assert_same_rows(read_via_sql(keyed), (INITIAL_VALUES | {7: "new"}).items())

    result_df = keyed.rows_for(create_local_frame(spark, [(7,)], "key int"))
    assert (result_df.collect(), len(bucket_paths(result_df.inputFiles()))) == (
        [(7, "new")],
        1,
    )


def test_sql_key_lookup_skips_most_rows(spark, keyed, configure):
    configure({"parquet.page.row.count.limit": 100})
    keyed.upsert(
        spark.range(40_000).selectExpr("id * 7919 % 40000 AS key", "'new' AS value")
    )
    result_df = spark.sql(f"SELECT * FROM {keyed.table.name} WHERE key = 20000")
    assert result_df.collect() == [(20_000, "new")]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 2000


@pytest.mark.usefixtures("as_on_a_cluster")
def test_interleaved_appends_inserts_and_replacements_match_reference(spark, keyed):
    rng, expected = Random(0), list(INITIAL_VALUES.items())
    for step in range(3):
        appended = [
            (rng.choice([0, None, rng.randrange(300)]), f"appended {step}")
            for _ in range(60)
        ]
        keyed.table.append(create_local_frame(spark, appended, SCHEMA))
        spark.sql(
            f"INSERT INTO {keyed.table.name} VALUES ({step}, 'inserted'), (999, 'inserted')"
        )
        expected += [*appended, (step, "inserted"), (999, "inserted")]

        keys = [step, *rng.sample([None, *range(10, 300)], 2)]
        keys_df = create_local_frame(spark, [(key,) for key in keys], "key bigint")
        assert_same_rows(
            keyed.rows_for(keys_df).collect(),
            [row for row in expected if row[0] in keys],
        )
        keyed.replace_keys(
            keys_df, create_local_frame(spark, [(keys[1], "changed")], SCHEMA)
        )
        expected = [
            *(row for row in expected if row[0] not in keys),
            (keys[1], "changed"),
        ]
        assert_same_rows(read_via_sql(keyed), expected)
        assert keyed.table.folders() == ["by-key-8"]


def test_rebuckets_when_buckets_exceed_target_size(keyed, configure):
    configure({BUCKET_BYTES.key: keyed.table.folder.size_bytes("by-key-8") // 20})
    upsert(keyed, {None: "new"})
    assert keyed.table.folders() == ["by-key-32"]
    assert_same_rows(read_via_sql(keyed), (INITIAL_VALUES | {None: "new"}).items())


def test_upsert_rolls_back_after_rename_failure_or_crash(spark, keyed):
    path = keyed.table.folder.path
    marker = BatchMarker("feed")
    # Fail each of the three renames: the batch marker, the old bucket and the new bucket.
    for rename_index in range(3):
        with failing_rename(rename_index):
            upsert(keyed, {7: "new"}, marker)
        assert_same_rows(read_via_sql(keyed), INITIAL_VALUES.items())

    with failing_rename(2, dies=True):
        upsert(keyed, {7: "new"}, marker)
    with pytest.raises(IncompleteWriteError):
        Table(spark, path)
    keyed = KeyedTable(Table.create(spark, path), ["key"])
    assert_same_rows(read_via_sql(keyed), INITIAL_VALUES.items())
    for value in ("new", "replayed"):
        upsert(keyed, {7: value}, marker)
    assert_same_rows(read_via_sql(keyed), (INITIAL_VALUES | {7: "new"}).items())


def test_upsert_of_all_buckets_uses_two_renames_and_recovers_if_either_fails(
    spark, keyed, monkeypatch
):
    updates = dict.fromkeys(INITIAL_VALUES, "new")
    for rename_index, should_crash in ((0, False), (1, False), (1, True)):
        with failing_rename(rename_index, should_crash):
            upsert(keyed, updates)
        Table.recover(spark, keyed.table.folder.path)
        assert_same_rows(read_via_sql(keyed), INITIAL_VALUES.items())

    rename_calls, original_rename = [], Folder.rename
    monkeypatch.setattr(
        Folder, "rename", lambda *args: rename_calls.append(original_rename(*args))
    )
    upsert(keyed, updates)
    assert len(rename_calls) == 2
    assert_same_rows(read_via_sql(keyed), updates.items())


def test_corrupt_file_fails_upsert_and_query_despite_ignore_corrupt_files(
    keyed, tmp_path, configure
):
    configure({"spark.sql.files.ignoreCorruptFiles": "true"})
    # Deliberately corrupt one data file.
    next(tmp_path.glob("by-key-8/*/part-*")).write_bytes(b"no longer Parquet")
    files_before = sorted(keyed.read().inputFiles())
    for operation in (
        lambda: upsert(keyed, dict.fromkeys(range(100), "new")),
        lambda: read_via_sql(keyed),
    ):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            operation()
    assert sorted(keyed.read().inputFiles()) == files_before


def test_empty_upsert_is_noop_and_replace_keys_can_delete_all_rows(spark, keyed):
    files_before = sorted(keyed.read().inputFiles())
    upsert(keyed, {})
    assert sorted(keyed.read().inputFiles()) == files_before
    keyed.replace_keys(
        create_local_frame(spark, INITIAL_VALUES.items(), SCHEMA),
        create_local_frame(spark, [], SCHEMA),
    )
    assert read_via_sql(keyed) == []
