"""Stored tables that are replaced atomically.

Each write goes to a new version folder; the version becomes current only when
an empty commit marker named after it is created, which is a single atomic file
creation.  A job stopped mid-write leaves an uncommitted folder that readers
never see, so a stored table is always complete: the old one or the new one.
Earlier versions stay readable by name until :meth:`TableStore.empty_superseded`
replaces them by empty ones.

Layout under the store root::

    <root>/<table>/v=<folder>/part-*.parquet
    <root>/<table>/_commits/<version>      (names the folder holding the version)
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        fs, commits = self._fs(f"{self.table_dir(name)}/_commits")
        if not fs.exists(commits):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(commits))
        return sorted(n for n in names if not n.startswith("."))

    def current_version(self, name: str) -> str | None:
        versions = self.versions(name)
        return versions[-1] if versions else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def version_path(self, name: str, version: str) -> str:
        return f"{self.table_dir(name)}/v={version}"

    def folder_of(self, name: str, version: str) -> str:
        """Data folder of a committed version, as recorded in its commit marker."""
        fs, marker = self._fs(f"{self.table_dir(name)}/_commits/{version}")
        stream = fs.open(marker)
        try:
            folder = stream.readUTF()
        finally:
            stream.close()
        return self.version_path(name, folder)

    def read(self, name: str, version: str | None = None) -> DataFrame:
        version = version or self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"no stored table {name} under {self.root}")
        return self.spark.read.parquet(self.folder_of(name, version))

    def folders(self, name: str) -> list[str]:
        """Names of the folders below the table's own."""
        fs, table = self._fs(self.table_dir(name))
        return [status.getPath().getName() for status in fs.listStatus(table)] if fs.exists(table) else []

    def mark(self, name: str, version: str) -> None:
        """Record ``version`` of a step that holds no data, for :meth:`has_version`."""
        self._commit(name, version, "")

    def current_sql(self, name: str) -> str:
        """A query of the table that finds the current version each time it runs.

        The newest commit marker names the folder, which then prunes the scan as
        a partition; two bytes before the name hold its length.
        """
        columns = ", ".join(f"`{column}`" for column in self.read(name).columns)
        newest = f"SELECT max_by(substring(value, 3), _metadata.file_name) FROM text.`{self.table_dir(name)}/_commits`"
        return f"SELECT {columns} FROM parquet.`{self.table_dir(name)}` WHERE v = ({newest})"

    def empty_superseded(self, name: str) -> int:
        """Replace every version but the current one by an empty table; returns how many held rows.

        This includes folders that a stopped job left uncommitted, so nothing
        else may write to the table meanwhile.
        """
        current = self.folder_of(name, self.current_version(name))
        emptied = 0
        for found in self.folders(name):
            folder = f"{self.table_dir(name)}/{found}"
            if not found.startswith("v=") or folder == current:
                continue
            old = self.spark.read.schema(self.read(name).schema).parquet(folder)
            if not old.isEmpty():
                self.spark.createDataFrame([], old.schema).write.mode("overwrite").parquet(folder)
                emptied += 1
        return emptied

    def has_version(self, name: str, version: str) -> bool:
        fs, marker = self._fs(f"{self.table_dir(name)}/_commits/{version}")
        return bool(fs.exists(marker))

    def has_tag(self, name: str, tag: str) -> bool:
        return any(v.partition("-")[2] == tag for v in self.versions(name))

    def read_all(self, name: str) -> DataFrame | None:
        """Union of every committed version, for tables that grow by one version per batch."""
        versions = self.versions(name)
        if not versions:
            return None
        return self.spark.read.parquet(*[self.folder_of(name, v) for v in versions])

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        version: str | None = None,
        tag: str | None = None,
    ) -> str:
        """Replace table ``name`` by ``df`` in full; returns the committed version.

        Data goes to a fresh folder; the version is committed by renaming a
        marker naming that folder into ``_commits``, which is atomic.  A
        caller-chosen ``version`` (such as a stream's batch number) must sort
        after the table's earlier versions.  A ``tag`` (such as a batch id) is
        recorded in the version name, so :meth:`has_tag` can tell later that
        this write was committed.
        """
        version = version or f"{time.time_ns():020d}-{tag or uuid.uuid4().hex[:8]}"
        self._commit(name, version, self._write_folder(name, df, version, partition_by))
        return version

    def write_together(self, tables: dict[str, DataFrame]) -> None:
        """Replace several tables, none before all of them are written."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        folders = {name: self._write_folder(name, df, version) for name, df in tables.items()}
        for name, folder in folders.items():
            self._commit(name, version, folder)

    def _write_folder(self, name: str, df: DataFrame, version: str, partition_by: list[str] | None = None) -> str:
        folder = f"{version}.{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(name, folder))
        return folder

    def _commit(self, name: str, version: str, folder: str) -> None:
        commits = f"{self.table_dir(name)}/_commits"
        fs, pending = self._fs(f"{commits}/.pending-{uuid.uuid4().hex}")
        out = fs.create(pending, False)
        out.writeUTF(folder)
        out.close()
        if not fs.rename(pending, self._Path(f"{commits}/{version}")):
            raise FileExistsError(f"version {version} of {name} was committed by another writer")

    def write_and_read(self, name: str, df: DataFrame) -> DataFrame:
        return self.read(name, self.write(name, df))
