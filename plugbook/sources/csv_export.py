"""Export a DataFrame as a single CSV file, for consumers that cannot read a directory of part files."""

from __future__ import annotations

import shutil
from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugbook.functions.csv import format_record
from plugbook.schema import COLUMNS, HEADERS
from plugbook.sources.csv_files import Dialect
from plugbook.sources.folder import Folder
from plugbook.sources.publishing import replace_output
from plugbook.workspace import create_local_frame

_MOUNTED = "file:"


def export_vehicles(
    vehicles: DataFrame, path: str, dialect: Dialect = Dialect()
) -> None:
    """Write the vehicle columns, typed or as strings, to a single CSV file with the registry's headers."""
    write_csv_file(vehicles.select(*COLUMNS), path, dialect, HEADERS)


def write_csv_file(
    df: DataFrame,
    path: str,
    dialect: Dialect = Dialect(),
    headers: Sequence[str] | None = None,
) -> None:
    """Atomically write `df` to a single UTF-8 CSV file at `path`.

    `headers` defaults to the column names. Nulls are written as empty fields, and a field is quoted only
    if it starts with a quote or contains the separator or a line break. Tasks write part files in parallel.
    The parts are then concatenated natively if the file system supports it (e.g. HDFS), or by Spark tasks
    on a mounted file system. Other file systems fall back to a single-stream copy.
    """
    spark = df.sparkSession
    if Folder(spark, path).is_folder():
        raise IsADirectoryError(f"{path} is a folder, which a file will not replace")
    columns = [f"_{position}" for position in range(len(df.columns))]
    record = format_record(list(map(F.col, columns)), dialect.separator)
    header_df = create_local_frame(
        spark,
        [headers or df.columns],
        ", ".join(f"{column} string" for column in columns),
    )
    header = f"{header_df.select(record).first()[0]}\n" if dialect.has_header else ""

    def write(target: str) -> None:
        folder = Folder(spark, target.rsplit("/", 1)[0])
        parts_dir = folder.new_child("parts")
        df.toDF(*columns).select(record).write.text(
            folder.resolve(parts_dir), compression="none"
        )
        part_files = [
            f"{parts_dir}/{name}"
            for name in folder.children(parts_dir)
            if name.startswith("part-")
        ]
        folder.create_text(f"{parts_dir}/header", header)
        _concatenate_part_files(
            spark, folder, [f"{parts_dir}/header", *part_files], target
        )
        folder.discard(parts_dir)

    replace_output(spark, path, write)


def _concatenate_part_files(
    spark: SparkSession, folder: Folder, pieces: Sequence[str], target: str
) -> None:
    if folder.can_concatenate() or not target.startswith(_MOUNTED):
        folder.concatenate(pieces, target)
        return
    output_path = target.removeprefix(_MOUNTED)
    *offsets, total_bytes = accumulate(map(folder.size_bytes, pieces), initial=0)
    with open(output_path, "xb") as file:
        file.truncate(total_bytes)

    # Idempotent: a retried task writes the same bytes at the same offset.
    def copy_parts(batches: Iterator) -> Iterator:
        for batch in batches:
            for part in batch.to_pylist():
                with open(part["path"], "rb") as source, open(
                    output_path, "r+b"
                ) as file:
                    file.seek(part["offset"])
                    shutil.copyfileobj(source, file)
            yield batch

    paths = (folder.resolve(part_file).removeprefix(_MOUNTED) for part_file in pieces)
    offsets_df = create_local_frame(
        spark, zip(paths, offsets), "path string, offset bigint"
    )
    offsets_df.mapInArrow(copy_parts, offsets_df.schema).write.format("noop").mode(
        "overwrite"
    ).save()
