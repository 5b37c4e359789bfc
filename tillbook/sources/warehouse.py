"""Warehouse tables kept as immutable version folders.

A table is a folder ``<root>/<table>`` holding one sub-folder per written
version, ``v=<tag>``. A version counts only once Spark's job commit has put
its ``_SUCCESS`` marker there, so a write that stopped part-way is invisible.
Nothing is ever overwritten or deleted:

* "replace the table" writes a new version; readers take the newest one;
* "append to the table" writes a new version; readers take the union;
* rerunning a write under a tag that already committed is skipped (or raises,
  for immutable snapshots), which makes a restarted job idempotent;
* a finished run publishes the folders of all its tables in one record, written last, so
  readers who follow the newest record never see tables of two runs together;
* a tag whose earlier attempt stopped part-way gets a fresh attempt folder
  ``v=<tag>~<n>`` beside the unfinished one.

Listing folders goes through the Hadoop ``FileSystem`` of the session, so the
same code runs on local disks, HDFS or object stores.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PREFIX = "v="
_MARKER = "_SUCCESS"
_RUNS = "published_runs"


def run_tag(run_ts: datetime) -> str:
    """Sortable folder tag of a run timestamp, to the microsecond."""
    return run_ts.strftime("%Y%m%dT%H%M%S%f")


class VersionExistsError(RuntimeError):
    """A version with this tag has already been committed."""


@dataclass(frozen=True)
class PublishedRun:
    """The tables of one finished run; a table may lie in several folders, older ones first."""

    tag: str
    folders: dict[str, list[str]]

    @property
    def run_ts(self) -> datetime:
        return datetime.strptime(self.tag, "%Y%m%dT%H%M%S%f")


class Warehouse:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system -----------------------------------------------------
    def _fs(self, path: str):
        sc = self.spark.sparkContext
        hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(sc._jsc.hadoopConfiguration()), hpath

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def _subfolders(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(
            st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()
        )

    def stored_bytes(self, paths: Sequence[str]) -> int:
        """Size of all files in some folders."""
        return sum(fs.getContentSummary(p).getLength() for fs, p in map(self._fs, paths))

    # -- versions --------------------------------------------------------
    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _folders(self, table: str) -> list[tuple[str, int, str]]:
        """(tag, attempt, path) of every version folder, committed or not."""
        out = []
        for name in self._subfolders(self.table_path(table)):
            if not name.startswith(_PREFIX):
                continue
            tag, _, attempt = name[len(_PREFIX):].partition("~")
            out.append((tag, int(attempt or 0), f"{self.table_path(table)}/{name}"))
        return sorted(out)

    def committed(self, table: str, after: str | None = None, until: str | None = None) -> list[tuple[str, str]]:
        """(tag, path) of committed versions, oldest first, one per tag; ``after`` and ``until`` bound the tags."""
        seen: dict[str, str] = {}
        for tag, _, path in self._folders(table):
            wanted = (after is None or tag > after) and (until is None or tag <= until)
            if wanted and tag not in seen and self._exists(f"{path}/{_MARKER}"):
                seen[tag] = path
        return sorted(seen.items())

    def _newest_committed(self, table: str, accept) -> str | None:
        """Path of the newest committed version whose tag ``accept`` admits.

        One listing of the table folder, then commit markers are probed from
        the newest folder down, so the cost does not grow with the number of
        older versions.
        """
        for tag, _, path in reversed(self._folders(table)):
            if accept(tag) and self._exists(f"{path}/{_MARKER}"):
                return path
        return None

    def version_path(self, table: str, tag: str) -> str | None:
        return self._newest_committed(table, lambda t: t == tag)

    def latest_path(self, table: str) -> str | None:
        return self._newest_committed(table, lambda t: True)

    def latest_before(self, table: str, tag: str) -> str | None:
        """Newest committed version with a tag sorting before ``tag``."""
        return self._newest_committed(table, lambda t: t < tag)

    def write(
        self,
        df: DataFrame,
        table: str,
        tag: str,
        *,
        if_committed: str = "skip",
        partition_by: Sequence[str] = (),
        options: dict[str, str] | None = None,
        fmt: str = "parquet",
    ) -> str:
        """Write ``df`` as version ``tag`` of ``table``; return its folder.

        ``if_committed`` says what to do when the tag already committed:
        ``"skip"`` keeps the committed version (a restarted job resumes),
        ``"error"`` raises :class:`VersionExistsError` (immutable versions).
        """
        done = self.version_path(table, tag)
        if done is not None:
            if if_committed == "error":
                raise VersionExistsError(f"{table} version {tag} already exists")
            return done
        attempts = [a for t, a, _ in self._folders(table) if t == tag]
        name = f"{_PREFIX}{tag}" + (f"~{max(attempts) + 1}" if attempts else "")
        path = f"{self.table_path(table)}/{name}"
        writer = df.write.mode("errorifexists").format(fmt)
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return path

    def read(
        self, table: str, tag: str | None = None, schema: T.StructType | None = None
    ) -> DataFrame:
        """Read the newest committed version, or version ``tag``."""
        path = self.latest_path(table) if tag is None else self.version_path(table, tag)
        if path is None:
            if schema is not None and tag is None:
                return self.spark.createDataFrame([], schema)
            raise FileNotFoundError(
                f"{table}: no committed version" + (f" {tag}" if tag else "")
            )
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def read_all(self, table: str, schema: T.StructType) -> DataFrame:
        """Union of every committed version: the table as an append-only log."""
        paths = [p for _, p in self.committed(table)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # -- finished runs ---------------------------------------------------
    def publish(self, tag: str, folders: Mapping[str, Sequence[str]]) -> None:
        """Make the tables of a run visible to readers, all at the same moment.

        ``folders`` holds the paths that :meth:`write` gave. The record is a version like any other, so it
        counts once Spark has committed it. A run that stops earlier stays invisible.
        """
        rows = [(t, i, p.removeprefix(f"{self.root}/")) for t, paths in folders.items() for i, p in enumerate(paths)]
        record = self.spark.createDataFrame(rows, "table_name string, place int, folder string")
        self.write(record.coalesce(1), _RUNS, tag)

    def published(self, before: str | None = None) -> PublishedRun | None:
        """The newest finished run (with a tag before ``before``, if given); None if there is none."""
        path = self.latest_path(_RUNS) if before is None else self.latest_before(_RUNS, before)
        if path is None:
            return None
        folders: dict[str, list[str]] = {}
        for row in self.spark.read.parquet(path).orderBy("table_name", "place").collect():
            folders.setdefault(row.table_name, []).append(f"{self.root}/{row.folder}")
        return PublishedRun(path.rpartition(_PREFIX)[2].partition("~")[0], folders)
