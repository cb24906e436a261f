"""File operations that the DataFrame API lacks, for any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Reader options. A cluster may be configured to ignore corrupt or missing files, which would silently drop rows.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


class Folder:
    """A path on a Hadoop-compatible file system, such as HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        # Use the same Hadoop configuration as Spark's readers, including any credentials set on the session.
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._own_children: set[str] = set()
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def resolve(self, name: str) -> str:
        """Return the full path of `name`, which may be absolute or relative to this directory."""
        return self._child(name).toString()

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._child(name))

    def is_folder(self, name: str = ".") -> bool:
        return (
            self.exists(name)
            and self._fs.getFileStatus(self._child(name)).isDirectory()
        )

    def children(self, name: str) -> list[str]:
        """List the names of the direct children of `name`, or return an empty list if it does not exist."""
        statuses = self._fs.listStatus(self._child(name)) if self.exists(name) else []
        return sorted(status.getPath().getName() for status in statuses)

    def partitions(self, name: str) -> list[str]:
        """List the leaf partition directories under `name` as relative paths, e.g. `year=2020/state=XA`."""
        partition_paths = []
        for child in self.children(name):
            if "=" in child:
                partition_paths += [
                    f"{child}/{subpath}"
                    for subpath in self.partitions(f"{name}/{child}")
                ] or [child]
        return partition_paths

    def size_bytes(self, name: str) -> int:
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a text file. If it already exists, leave it unchanged and return False."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        created = not self.exists(name) and self._fs.rename(
            temp_path, self._child(name)
        )
        if created:
            self._own_children.add(name)
        else:
            self._fs.delete(temp_path, False)
        return created

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise OSError(f"Cannot rename {self.resolve(name)} to {target.toString()}")

    def can_concatenate(self) -> bool:
        """Return whether the file system supports native file concatenation."""
        return self._fs.hasPathCapability(
            self._child("."), "fs.capability.paths.concat"
        )

    def concatenate(self, part_files: Sequence[str], name: str) -> None:
        """Merge `part_files` into the new file `name`. They must share a directory this instance owns and may be deleted."""
        self._require_own(*part_files)
        non_empty_parts = [part for part in part_files if self.size_bytes(part)]
        if non_empty_parts and self.can_concatenate():
            sources = self._gateway.new_array(self._new_path, len(non_empty_parts))
            for index, part in enumerate(non_empty_parts):
                sources[index] = self._child(part)
            # Some file systems append to the target and others overwrite it, so start with an empty file.
            self.create_text(merged := f"{non_empty_parts[0]}.whole", "")
            self._fs.concat(self._child(merged), sources)
            self.rename(merged, name)
            return
        with closing(self._fs.create(self._child(name), False)) as merged:
            for part in non_empty_parts:
                with closing(self._fs.open(self._child(part))) as stream:
                    stream.transferTo(merged)

    def new_child(self, parent: str) -> str:
        """Reserve a unique path under `parent`. Only paths owned by this instance can be passed to `discard`."""
        name = f"{parent}/{uuid.uuid4().hex}"
        self._own_children.add(name)
        return name

    def discard(self, name: str, files: Collection[str] | None = None) -> None:
        """Delete a path this instance created or reserved, or only the given `files` in it or its partitions."""
        self._require_own(name)
        if files is None:
            self._fs.delete(self._child(name), True)
            self._own_children.discard(name)
            return
        for folder in [
            f"{name}/{partition}" for partition in self.partitions(name)
        ] or [name]:
            for file in set(self.children(folder)).intersection(files):
                self._fs.delete(self._child(f"{folder}/{file}"), False)

    def _require_own(self, *names: str) -> None:
        for name in names:
            if ".." in name.split("/") or not any(
                f"{name}/".startswith(f"{owned}/") for owned in self._own_children
            ):
                raise ValueError(f"{self.resolve(name)} was not made by this run")

    def _child(self, name: str) -> JavaObject:
        return self._new_path(self.path, name)


def require_existing_path(spark: SparkSession, path: str) -> Folder:
    """Return the file or directory at `path`, raising FileNotFoundError if it does not exist."""
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"No such file or folder: {path}")
    return folder


def literal_path(path: str) -> str:
    """Escape glob characters in `path` so that Spark's readers treat it literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)
