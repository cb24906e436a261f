from __future__ import annotations

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plugbook.plans.load import LoadError, append_records
from plugbook.schema import RAW_RECORDS, VEHICLES
from plugbook.sources.folder import Folder
from plugbook.sources.publishing import IncompleteWriteError
from plugbook.sources.table import (
    BatchMarker,
    TableNameConflict,
    RowCountMismatch,
    Table,
    register,
)
from plugbook.workspace import (
    new_scratch_path,
    scratch_run,
    get_shared_folder,
    materialize_as_parquet,
)
from tests.builders import as_tuples, make_car, frame
from tests.comparison import assert_same_rows
from tests.faults import failing_rename

CARS = [make_car(), make_car(city="Wick")]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table.create(spark, str(tmp_path / "the office's 50%+ table"))
    table.append(frame(spark, CARS))
    return table


def read_in_both_sessions(table: Table) -> list:
    """Return the table's rows via Spark SQL, asserting that the writer's session and a new session agree."""
    rows = table.spark.sql(f"SELECT * FROM {table.name}").collect()
    assert_same_rows(
        Table(table.spark.newSession(), table.folder.path).read().collect(), rows
    )
    return rows


def test_new_table_is_empty_with_expected_schema(spark, tmp_path):
    df = Table.create(spark, str(tmp_path)).read()
    assert (df.schema, df.count()) == (VEHICLES, 0)


def test_create_registers_external_parquet_table(spark, table):
    metadata = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {table.name}").collect()
    }
    assert (metadata["Type"], metadata["Provider"]) == ("EXTERNAL", "parquet")
    assert spark.table(table.name).schema == VEHICLES
    spark.sql(f"DROP TABLE {table.name}")
    assert_same_rows(
        read_in_both_sessions(Table.create(spark, table.folder.path)), as_tuples(CARS)
    )


def test_rejects_temp_view_shadowing_table(spark, table):
    frame(spark, CARS[:1]).createTempView(table.name)
    with pytest.raises(TableNameConflict):
        table.replace(table.read())
    spark.catalog.dropTempView(table.name)
    spark.sql(f"DROP TABLE {table.name}")
    assert_same_rows(table.read().collect(), as_tuples(CARS))


def test_rejects_catalog_entry_without_recursive_file_lookup(spark, table):
    statement = "CREATE TABLE hand_made (city string) USING parquet LOCATION :location"
    spark.sql(statement, {"location": table.folder.path})
    assert spark.table("hand_made").isEmpty()
    with pytest.raises(TableNameConflict, match="recursiveFileLookup"):
        Table(spark, table.folder.path, "hand_made")


@pytest.mark.parametrize(
    ("partition_by", "clause"),
    [([], "PARTITIONED BY (state)"), (["state"], "OPTIONS (recursiveFileLookup true)")],
)
def test_rejects_catalog_entry_with_mismatched_partitioning(
    spark, tmp_path, partition_by, clause
):
    path = Table.create(spark, str(tmp_path), partition_by=partition_by).folder.path
    name = f"parts_{len(partition_by)}"
    spark.sql(
        f"CREATE TABLE {name} (city string, state string) USING parquet {clause} LOCATION '{path}'"
    )
    with pytest.raises(TableNameConflict, match="partitioned by"):
        Table(spark, path, name)


def test_invalid_partition_column_leaves_location_reusable(spark, tmp_path):
    with pytest.raises(ValueError, match="colour"):
        Table.create(spark, str(tmp_path), partition_by=["colour"])
    assert Table.create(spark, str(tmp_path)).partition_by == []


def test_another_application_can_query_table_by_qualified_name(spark, tmp_path):
    spark.sql(f"CREATE DATABASE northern_office LOCATION '{tmp_path}/database'")
    Table.create(spark, f"{tmp_path}/table", name="northern_office.cars").append(
        frame(spark, CARS)
    )
    script = (
        "import sys; from pyspark.sql import SparkSession; from plugbook.sources.table import Table;"
        "settings = {'spark.ui.enabled': 'false', 'spark.sql.warehouse.dir': sys.argv[1] + '/warehouse'};"
        "spark = SparkSession.builder.master('local[1]').config(map=settings).getOrCreate();"
        "Table(spark, sys.argv[1] + '/table');"
        "print(spark.sql('SELECT count(*) AS cars FROM northern_office.cars').first())"
    )
    command = [sys.executable, "-c", script, str(tmp_path)]
    assert "cars=2" in subprocess.check_output(
        command, cwd=Path(__file__).parents[1], text=True
    )


def test_another_application_can_query_table_by_name(table):
    script = (
        "import sys; from pyspark.sql import SparkSession; from plugbook.sources.table import Table;"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate();"
        "Table.create(spark, sys.argv[1], name='electric_vehicles');"
        "print(sorted(row.city for row in spark.sql('SELECT city FROM electric_vehicles').collect()))"
    )
    command = [sys.executable, "-c", script, table.folder.path]
    assert "['Ostmere', 'Wick']" in subprocess.check_output(
        command, cwd=Path(__file__).parents[1], text=True
    )


def test_table_name_is_persisted_and_bound_to_one_location(spark, tmp_path):
    Table.create(spark, f"{tmp_path}/first", name="taken_name")
    assert Table(spark, f"{tmp_path}/first").name == "taken_name"
    with pytest.raises(TableNameConflict, match="first"):
        Table.create(spark, f"{tmp_path}/second", name="taken_name")
    assert Table.create(spark, f"{tmp_path}/second").name != "taken_name"


def test_commit_is_visible_across_sessions_and_table_names(spark, table, tmp_path):
    reader_session = spark.newSession()
    reader_session.sql(f"CREATE DATABASE registry LOCATION '{tmp_path}/database'")
    Table(reader_session, table.folder.path, name="registry.cars")
    assert reader_session.table("registry.cars").count() == 2
    spark.sql(f"DROP TABLE {table.name}")
    table.replace(frame(spark, [make_car(city="New")]))
    assert reader_session.sql("SELECT city FROM registry.cars").collect() == [("New",)]


def test_rejects_location_with_glob_pattern(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Table.create(spark, f"{tmp_path}/table[1]")


def test_create_leaves_existing_table_unchanged(spark, table):
    reopened_table = Table.create(
        spark, table.folder.path, StructType.fromDDL("other int")
    )
    assert_same_rows(reopened_table.read().collect(), as_tuples(CARS))


def test_opening_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path))


def test_append_keeps_duplicates_and_resolves_columns_by_name(spark, table):
    table.append(frame(spark, CARS).select(*reversed(VEHICLES.names)))
    assert_same_rows(read_in_both_sessions(table), as_tuples(CARS * 2))


def test_append_rejects_column_type_mismatch(spark, table):
    with pytest.raises(ValueError, match="model_year"):
        table.append(frame(spark, CARS).withColumn("model_year", F.lit("2021")))


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_partial_write_failure_leaves_table_unchanged(spark, table, write):
    failing_df = (
        frame(spark, CARS)
        .repartition(2)
        .filter(F.assert_true(F.spark_partition_id() == 0).isNull())
    )
    with pytest.raises(Exception, match="is not true"):
        write(table, failing_df)
    assert_same_rows(read_in_both_sessions(table), as_tuples(CARS))


def test_replace_with_row_count_mismatch_leaves_table_unchanged(table):
    with pytest.raises(RowCountMismatch):
        table.replace(table.read().limit(1), expected_rows=2)
    assert_same_rows(read_in_both_sessions(table), as_tuples(CARS))


@pytest.mark.parametrize(
    ("write", "number"), [(Table.append, 1), (Table.replace, 1), (Table.replace, 2)]
)
def test_failed_rename_leaves_table_unchanged(spark, table, write, number):
    with failing_rename(number):
        write(table, frame(spark, [make_car(city="New")]), BatchMarker("feed"))
    assert_same_rows(read_in_both_sessions(table), as_tuples(CARS))
    assert not table.has(BatchMarker("feed"))


def test_recovery_rolls_back_write_interrupted_between_renames(spark, table):
    with failing_rename(1, dies=True):
        table.replace(frame(spark, [make_car(city="New")]))
    for operation in (
        lambda: Table(spark, table.folder.path),
        table.read,
        lambda: table.append(frame(spark, CARS)),
    ):
        with pytest.raises(IncompleteWriteError):
            operation()
    assert_same_rows(
        read_in_both_sessions(Table.recover(spark, table.folder.path)), as_tuples(CARS)
    )


def test_write_interrupted_after_final_rename_stays_committed(
    spark, table, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "discard", lambda *_: 1 / 0)
        table.append(frame(spark, CARS), BatchMarker("feed"))
    recovered_table = Table.create(spark, table.folder.path)
    assert (
        recovered_table.has(BatchMarker("feed"))
        and len(read_in_both_sessions(recovered_table)) == 4
    )


def test_replace_keeps_backup_of_previous_rows(spark, table):
    table.replace(table.read().filter("city = 'Wick'"))
    (backup,) = table.leftovers()
    assert (
        spark.read.parquet(backup, recursiveFileLookup=True).count(),
        len(read_in_both_sessions(table)),
    ) == (2, 1)


def test_append_from_stale_instance_preserves_newer_rows(spark, table):
    stale_table = Table(spark, table.folder.path)
    table.append(frame(spark, CARS))
    stale_table.append(frame(spark, CARS))
    assert len(read_in_both_sessions(table)) == 6


def test_append_records_is_atomic_and_reports_invalid_value(spark, table):
    valid = {"city": "", "model_year": " 2_021", "base_msrp": "n/a"}
    invalid = {"electric_range": "2147483648"}
    with pytest.raises(LoadError, match="electric_range is out of range: 2147483648"):
        append_records(table, frame(spark, [valid, invalid], RAW_RECORDS))
    assert (len(read_in_both_sessions(table)), table.leftovers()) == (2, [])
    append_records(table, frame(spark, [valid], RAW_RECORDS))
    assert_same_rows(
        read_in_both_sessions(table), as_tuples([*CARS, {"model_year": 2021}])
    )


def test_partitions_are_added_replaced_and_dropped_in_the_catalog(spark, tmp_path):
    table = Table.create(spark, str(tmp_path), partition_by=["model_year"])
    for _ in range(2):
        table.append(
            frame(spark, [make_car(model_year=year) for year in (2020, 2021, None)])
        )
    table.replace_partitions(
        frame(spark, [make_car(model_year=year) for year in (2021, 2022)])
    )
    counts = spark.sql(
        f"SELECT model_year, count(*) FROM {table.name} GROUP BY 1"
    ).collect()
    assert_same_rows(counts, [(2020, 2), (2021, 1), (2022, 1), (None, 2)])
    table.replace(frame(spark, [make_car(model_year=1999)]))
    assert spark.sql(f"SHOW PARTITIONS {table.name}").collect() == [
        ("model_year=1999",)
    ]


def test_append_with_batch_marker_is_idempotent(spark, table):
    for marker in (
        BatchMarker("feed", 0),
        BatchMarker("feed", 1),
        BatchMarker("feed", 1),
        BatchMarker("feed", 0),
        BatchMarker("other", 0),
    ):
        Table(spark, table.folder.path).append(frame(spark, [make_car()]), marker)
    assert len(read_in_both_sessions(table)) == 2 + 3


def test_register_does_not_modify_dataset(spark, tmp_path):
    dataset = tmp_path / "dataset"
    frame(spark, CARS).write.parquet(str(dataset))
    files = set(dataset.iterdir())
    register(spark, "registered_in_place", str(dataset))
    assert (spark.table("registered_in_place").count(), set(dataset.iterdir())) == (
        2,
        files,
    )
    with pytest.raises(FileExistsError):
        Table.create(spark, str(dataset))
    assert_same_rows(
        read_in_both_sessions(Table.create(spark, str(dataset), adopt=True)),
        as_tuples(CARS),
    )


@pytest.mark.parametrize(
    "layout", [["model_year"], ["postal_code", "model_year"]], ids=len
)
def test_register_and_adopt_preserve_partition_values(spark, tmp_path, layout):
    cars = [*CARS, make_car(model_year=None, postal_code="a=b")]
    name = f"partitioned_elsewhere_{len(layout)}"
    frame(spark, cars).write.parquet(f"{tmp_path}/dataset", partitionBy=layout)
    register(spark, name, f"{tmp_path}/dataset")
    assert_same_rows(
        spark.table(name).select(*VEHICLES.names).collect(), as_tuples(cars)
    )

    with pytest.raises(ValueError, match="not by"):
        Table.create(spark, f"{tmp_path}/dataset", partition_by=["city"], adopt=True)
    table = Table.create(spark, f"{tmp_path}/dataset", adopt=True)
    table.append(frame(spark, cars))
    assert table.partition_by == layout
    assert_same_rows(table.read().collect(), as_tuples(cars * 2))


def test_adopt_allows_extra_data_and_partition_columns_and_uppercase_names(
    spark, tmp_path
):
    df = (
        frame(spark, CARS)
        .toDF(*map(str.upper, VEHICLES.names))
        .withColumns({"day": F.lit(1), "note": F.lit("")})
    )
    df.write.parquet(f"{tmp_path}/dataset", partitionBy=["day"])
    assert_same_rows(
        read_in_both_sessions(Table.create(spark, f"{tmp_path}/dataset", adopt=True)),
        as_tuples(CARS),
    )


def test_register_and_adopt_reject_incompatible_schema_or_partitioning(spark, tmp_path):
    df = frame(spark, CARS)
    df.drop("city").write.parquet(f"{tmp_path}/missing")
    df.withColumn("postal_code", F.lit(1207)).write.parquet(f"{tmp_path}/mistyped")
    df.withColumnRenamed("state", "State").write.parquet(
        f"{tmp_path}/renamed", partitionBy=["State"]
    )
    for layout in ([], ["state"]):
        df.write.parquet(f"{tmp_path}/mixed", "append", layout)

    for dataset, reason in {
        "missing": "city",
        "mistyped": "postal_code",
        "renamed": "state",
        "mixed": "ways",
    }.items():
        with pytest.raises(ValueError, match=reason):
            register(spark, "unfit", f"{tmp_path}/{dataset}")
        with pytest.raises(ValueError, match=reason):
            Table.create(spark, f"{tmp_path}/{dataset}", name="unfit", adopt=True)
    assert not spark.catalog.tableExists("unfit") and not list(tmp_path.rglob("*.json"))


def test_discard_rejects_folders_not_owned_by_current_run(spark, table):
    with pytest.raises(ValueError):
        Folder(spark, table.folder.path).discard(table.folders()[0])
    assert len(read_in_both_sessions(table)) == 2


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert first_path != second_path and first_path.startswith(get_shared_folder(spark))


def test_scratch_run_cleans_up_only_its_own_tables(spark):
    existing_df = materialize_as_parquet(frame(spark, CARS), "earlier")
    with pytest.raises(ZeroDivisionError), scratch_run(spark):
        files = materialize_as_parquet(existing_df, "within").inputFiles()
        assert Folder(spark, files[0]).exists()
        raise ZeroDivisionError
    assert not Folder(spark, files[0]).exists() and len(existing_df.collect()) == 2
    assert "/runs/" not in new_scratch_path(spark, "later")


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
