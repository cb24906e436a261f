"""All-or-nothing publishing of output files.

Spark's overwrite mode clears a folder before it knows that the new write will succeed, so output
is staged and then renamed into place. A single rename is atomic. Multiple renames are first recorded
in a journal file, so they can be rolled back if one fails or the application crashes between them.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from plugbook.sources.folder import Folder

# Sibling folder of an output that holds its previous and incomplete runs. Parquet readers skip `_` prefixes.
RUNS_FOLDER = "_runs"
# Held while renaming, so the journal of an active write in this process is not mistaken for a crashed write's.
_MOVE_LOCK = threading.Lock()


class IncompleteWriteError(RuntimeError):
    """Another writer is committing files, or crashed mid-commit."""


def rename_all_with_rollback(
    folder: Folder, moves: Sequence[tuple[str, str]], journal_file: str
) -> None:
    """Apply the (source, destination) renames in `moves` in order, rolling all of them back on failure."""
    with _MOVE_LOCK:
        if len(moves) == 1 and not folder.exists(journal_file):
            folder.rename(*moves[0])
            return
        if not folder.create_text(journal_file, json.dumps(moves)):
            raise _incomplete_write_error(folder, journal_file)
        try:
            for source, destination in moves:
                folder.rename(source, destination)
        finally:
            _roll_back_incomplete_renames(folder, moves)
            folder.discard(journal_file)


def recover(folder: Folder, journal_file: str) -> None:
    """Roll back the renames of a writer that crashed mid-commit. Only the next writer may call this."""
    with _MOVE_LOCK:
        if folder.exists(journal_file):
            _roll_back_incomplete_renames(
                folder, json.loads(folder.read_text(journal_file))
            )
            folder.rename(journal_file, f"{journal_file}.{uuid.uuid4().hex}.recovered")


def require_no_pending_write(folder: Folder, journal_file: str) -> None:
    """Raise IncompleteWriteError if `folder` may contain a partially committed write."""
    with _MOVE_LOCK:
        if folder.exists(journal_file):
            raise _incomplete_write_error(folder, journal_file)


def replace_output(
    spark: SparkSession,
    path: str,
    write_fn: Callable[[str], object],
    by_partition: bool = False,
) -> None:
    """Call `write_fn` with a staging path, then replace `path` with the file or folder it wrote.

    With `by_partition`, only the written partitions are overwritten. On failure, the previous output
    stays at `path`. The exception is a crash between renames, which leaves some of it missing until
    the next run or `recover_output` restores it. Replaced data is retained in `RUNS_FOLDER`.
    """
    folder, output_name, journal_file = _resolve_output_paths(spark, path)
    recover(folder, journal_file)
    staging_path = folder.new_child(RUNS_FOLDER)
    write_fn(folder.resolve(staging_path))

    suffixes = (
        [f"/{partition}" for partition in folder.partitions(staging_path)]
        if by_partition and folder.exists(output_name)
        else [""]
    )
    moves = []
    for suffix in suffixes:
        if folder.exists(destination := output_name + suffix):
            moves.append((destination, f"{staging_path}-before-{destination}"))
        moves.append((staging_path + suffix, destination))
    rename_all_with_rollback(folder, moves, journal_file)
    folder.discard(staging_path)


def recover_output(spark: SparkSession, path: str) -> None:
    """Restore the previous output at `path` if its writer crashed mid-commit. No writer may be running."""
    folder, _, journal_file = _resolve_output_paths(spark, path)
    recover(folder, journal_file)


def require_complete_output(spark: SparkSession, path: str) -> None:
    """Raise IncompleteWriteError if a pending write may have left `path` missing or with data from two runs."""
    folder, _, journal_file = _resolve_output_paths(spark, path)
    require_no_pending_write(folder, journal_file)


def _resolve_output_paths(spark: SparkSession, path: str) -> tuple[Folder, str, str]:
    """Return the parent folder of `path`, plus the output and journal paths relative to it."""
    parent, output_name = Folder(spark, path).path.rsplit("/", 1)
    return (
        Folder(spark, f"{parent}/"),
        output_name,
        f"{RUNS_FOLDER}/{output_name}.moves.json",
    )


def _roll_back_incomplete_renames(
    folder: Folder, moves: Sequence[Sequence[str]]
) -> None:
    if moves and folder.exists(moves[-1][0]):
        for source, destination in reversed(moves):
            if not folder.exists(source):
                folder.rename(destination, source)


def _incomplete_write_error(folder: Folder, journal_file: str) -> IncompleteWriteError:
    return IncompleteWriteError(
        f"{folder.resolve(journal_file)} tells of a write that is under way or was interrupted"
    )
