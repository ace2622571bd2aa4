"""File-based tables with idempotent appends and overwrites.

Each write goes to a new sub-folder and is committed only once its marker file exists::

    sales/tidemill_commit=<token>_<label>/part-*.parquet
    sales/_commits/<version>.<replaced versions>.<label>.<token>

Readers never see a partial write, the previous version stays readable until the new one is
committed, and a write whose label is already committed is skipped. Files are never deleted: pass
:meth:`StoredTable.superseded_folders` to the storage system's cleanup process. Concurrent writers
to the same table are not supported.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import takewhile
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.operators.columns import column
from tidemill.plans.concurrent import run_concurrently
from tidemill.session import configure
from tidemill.sources import formats
from tidemill.sources.folders import MarkerFolder, exists

logger = logging.getLogger(__name__)

COMPACT_AFTER_COMMITS = 64

_COMMIT_COLUMN = "tidemill_commit"
_NO_FILES = "empty"
_LABEL = re.compile(r"[A-Za-z0-9_-]+")
_TEXT_WRITERS = {"csv": formats.write_csv, "json": formats.write_json}
_TEXT_READERS = {"csv": formats.read_csv, "json": formats.read_json}


class _Commit(NamedTuple):
    """A commit that overwrites the versions in ``replaces``, or appends if there are none.

    An append with ``hides`` set overwrites the partitions listed in its marker file.
    """

    version: int
    replaces: range | None
    label: str
    token: str
    hides: bool = False

    @classmethod
    def parse(cls, marker: str) -> "_Commit":
        version, replaces, label, token = marker.split(".")
        if replaces in ("none", "partitions"):
            return cls(int(version), None, label, token, hides=replaces == "partitions")
        first, _, last = replaces.rpartition("-")
        return cls(int(version), range(int(first or 0), int(last) + 1), label, token)

    @property
    def marker(self) -> str:
        replaces = "partitions" if self.hides else "none"
        if self.replaces:
            replaces = f"{self.replaces[0]}-{self.replaces[-1]}"
        return f"{self.version:08d}.{replaces}.{self.label}.{self.token}"

    @property
    def name(self) -> str:
        return f"{self.token}_{self.label}".removesuffix("_")

    @property
    def folder(self) -> str:
        return f"{_COMMIT_COLUMN}={self.name}"


class Layout(NamedTuple):
    """A table's file layout. Only Parquet supports partitioning and sorting."""

    file_format: Literal["parquet", "csv", "json"] = "parquet"
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()


class StoredTable:
    """A versioned table at ``path``. Writes default to the layout of the previous commit.

    ``initial`` is externally stored data treated as version 0, which lets a job adopt an existing
    table without copying it.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ):
        self.spark = configure(spark)
        self.path = path.rstrip("/")
        self._initial = initial
        self._markers = MarkerFolder(spark, f"{self.path}/_commits")

    def version(self) -> int:
        """Return the latest version number, or 0 if there are no commits."""
        return max((commit.version for commit in self._commits()), default=0)

    def labels(self) -> list[str]:
        """Return the labels of all commits, oldest first."""
        return [commit.label for commit in self._commits()]

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot as of ``version`` (default: latest). Later writes do not affect it."""
        commits = [
            c for c in self._commits() if version is None or c.version <= version
        ]
        if self._initial is None or any(
            0 in (commit.replaces or ()) for commit in commits
        ):
            return self._scan(_get_live_commits(commits))
        return (
            self._initial.unionByName(self._scan(_get_live_commits(commits)))
            if commits
            else self._initial
        )

    def read_before(self, label: str) -> DataFrame:
        """Read the snapshot before the commit with this label, or the latest if there is none."""
        matching_versions = [
            commit.version for commit in self._commits() if commit.label == label
        ]
        return self.read(matching_versions[0] - 1 if matching_versions else None)

    def read_labelled(self, *labels: str) -> DataFrame:
        """Read the rows written by the commits with these labels."""
        return self._scan(
            [commit for commit in self._commits() if commit.label in labels]
        )

    def create(self, schema: formats.Schema, layout: Layout | None = None) -> None:
        """Create an empty table if it does not exist."""
        if self._initial is None and not self._commits():
            table_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._mark(
                _Commit(1, None, "create", _NO_FILES), table_schema, layout or Layout()
            )

    def append(
        self, df: DataFrame, label: str | None = None, *, layout: Layout | None = None
    ) -> None:
        """Append rows, skipping the write if this label is already committed."""
        self._write(df, label, None, layout)

    def append_numbered(
        self, df: DataFrame, label: str | None = None, *, id_column: str
    ) -> None:
        """Append rows with a surrogate key as the first column. IDs increase but may have gaps."""
        newest_first = (
            c
            for c in reversed(_get_live_commits(self._commits()))
            if c.token != _NO_FILES
        )
        max_ids = (
            self._scan([c]).agg(F.max(id_column)).first()[0] for c in newest_first
        )
        last_id = next((max_id for max_id in max_ids if max_id is not None), 0)
        new_id = F.monotonically_increasing_id() + (last_id + 1)
        self.append(df.select(new_id.alias(id_column), "*"), label)

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        *,
        version: int | None = None,
        layout: Layout | None = None,
    ) -> None:
        """Overwrite the data as of ``version``, unless this label is already committed.

        Pass the version that ``df`` was derived from to preserve any rows appended since.
        """
        self._write(
            df,
            label,
            range((self.version() if version is None else version) + 1),
            layout,
        )

    def replace_partitions(self, df: DataFrame, values: Sequence[int]) -> None:
        """Overwrite only the partitions whose first partition column is in ``values``."""
        if not self.layout().partition_by or self._initial is not None:
            raise ValueError(f"{self.path} does not hold all its rows in partitions")
        self._write(df, None, None, None, hidden=values)

    def layout(self) -> Layout:
        """Return the layout of the latest commit."""
        commits = self._commits()
        return self._describe(commits[-1])[1] if commits else Layout()

    def compact(self, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Compact live commits into one with ``merge`` once they exceed the commit threshold."""
        live = _get_live_commits(self._commits())
        if len(live) > COMPACT_AFTER_COMMITS:
            self.replace(merge(self.read(live[-1].version)), version=live[-1].version)

    def compact_recent(self, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Run tiered compaction on a growing table. ``merge`` must be valid on any subset of rows.

        Unlike :meth:`compact`, this merges commits tier by tier, starting with the smallest. Each
        row is therefore rewritten only a few times, even with a long commit history.
        """
        max_span = 1
        while True:
            newest_first = reversed(_get_live_commits(self._commits()))
            tier = [*takewhile(partial(_covers_at_most, max_span), newest_first)][::-1]
            if len(tier) <= COMPACT_AFTER_COMMITS:
                return
            start = tier[0].replaces[0] if tier[0].replaces else tier[0].version
            self._write(
                merge(self._scan(tier)), None, range(start, tier[-1].version + 1), None
            )
            max_span *= 2 * COMPACT_AFTER_COMMITS

    def superseded_folders(self) -> list[str]:
        """Return the folders that the latest version no longer references."""
        commits = self._commits()
        live = _get_live_commits(commits)
        partition_dirs = {
            f"{folder}/{partition_col}={value}"
            for prior_commits, partition_col, values in self._hidden_partitions(live)
            for folder in self._folders(prior_commits)
            for value in values
        }
        commit_dirs = self._folders(
            [commit for commit in commits if commit not in live]
        )
        return commit_dirs + sorted(
            path for path in partition_dirs if exists(self.spark, path)
        )

    def _hidden_partitions(self, commits: Sequence[_Commit]) -> Iterator[tuple]:
        """Yield (prior commits, partition column, values) for each partition overwrite."""
        for i, commit in enumerate(commits):
            if commit.hides:
                metadata = json.loads(self._markers.read(commit.marker))
                yield commits[:i], metadata["layout"]["partition_by"][0], metadata[
                    "hidden"
                ]

    def _commits(self) -> list[_Commit]:
        return [_Commit.parse(marker) for marker in sorted(self._markers.names())]

    def _folders(self, commits: Sequence[_Commit]) -> list[str]:
        return [
            f"{self.path}/{commit.folder}"
            for commit in commits
            if commit.token != _NO_FILES
        ]

    def _describe(self, commit: _Commit) -> tuple[StructType, Layout]:
        metadata = json.loads(self._markers.read(commit.marker))
        return StructType.fromJson(metadata["schema"]), Layout(**metadata["layout"])

    def _mark(
        self,
        commit: _Commit,
        schema: StructType,
        layout: Layout,
        hidden: Sequence[int] = (),
    ) -> None:
        metadata = {
            "schema": schema.jsonValue(),
            "layout": layout._asdict(),
            "hidden": hidden,
        }
        self._markers.add(commit.marker, json.dumps(metadata))

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"no such table or write at {self.path}")
        schema, layout = self._describe(commits[-1])
        folders = self._folders(commits)
        if not folders:
            return formats.from_rows(self.spark, [], schema)
        if layout.file_format != "parquet":
            return _TEXT_READERS[layout.file_format](self.spark, folders, schema)
        read_schema = StructType(list(schema)).add(_COMMIT_COLUMN, "string")
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        for prior_commits, partition_col, values in self._hidden_partitions(commits):
            is_prior_commit = F.col(_COMMIT_COLUMN).isin(
                [commit.name for commit in prior_commits]
            )
            df = df.filter(
                ~(is_prior_commit & column(partition_col).isin(values)).eqNullSafe(True)
            )
        return df.select(*map(column, schema.names))

    def _write(
        self,
        df: DataFrame,
        label: str | None,
        replaces: range | None,
        layout: Layout | None,
        hidden: Sequence[int] = (),
    ) -> None:
        if label is not None and not _LABEL.fullmatch(label):
            raise ValueError(
                f"a label takes letters, digits, '-' and '_', not {label!r}"
            )
        commits = self._commits()
        if any(commit.label == label for commit in commits):
            logger.info("%s holds the write %s already", self.path, label)
            return
        layout = self._fitting_layout(df.schema, layout, commits, replaces)
        pending = _Commit(
            0, replaces, label or "", uuid.uuid4().hex[:12], hides=bool(hidden)
        )
        folder = f"{self.path}/{pending.folder}"
        if layout.file_format == "parquet":
            formats.write_parquet(df, folder, layout.partition_by, layout.sort_by)
        else:
            _TEXT_WRITERS[layout.file_format](df, folder)
        commit = pending._replace(version=self.version() + 1)
        self._mark(commit, df.schema, layout, list(hidden))
        logger.info(
            "wrote version %d of %s to %s", commit.version, self.path, commit.folder
        )

    def _fitting_layout(
        self,
        schema: StructType,
        layout: Layout | None,
        commits: Sequence[_Commit],
        replaces: range | None,
    ) -> Layout:
        """Resolve the layout for a write, raising if the write conflicts with retained commits."""
        if not commits:
            return layout or Layout()
        stored_schema, stored_layout = self._describe(commits[-1])
        layout = layout or stored_layout
        retained = [
            commit
            for commit in _get_live_commits(commits)
            if commit.version not in (replaces or ())
        ]
        if replaces and any(c.replaces and c.version > replaces[-1] for c in retained):
            raise ValueError(
                f"version {replaces[-1]} of {self.path} has been replaced already"
            )
        actual = _write_signature(schema, layout)
        expected = _write_signature(stored_schema, stored_layout)
        if retained and actual != expected:
            raise ValueError(f"{self.path} holds {expected}, not {actual}")
        return layout


def _write_signature(schema: StructType, layout: Layout) -> str:
    """Describe the schema, format and partitioning that commits read together must share."""
    return f"{schema.simpleString()} as {layout.file_format} by {list(layout.partition_by)}"


def _get_live_commits(commits: Sequence[_Commit]) -> list[_Commit]:
    """Return the commits that have not been superseded by a later commit."""
    live: list[_Commit] = []
    for commit in commits:
        if commit.replaces:
            live = [prior for prior in live if prior.version not in commit.replaces]
        live.append(commit)
    return live


def _covers_at_most(versions: int, commit: _Commit) -> bool:
    return len(commit.replaces or ()) <= versions and not commit.hides


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the table at ``path``, falling back to plain Parquet files."""
    table = StoredTable(spark, path)
    return table.read() if table.version() else formats.read_parquet(spark, path)


def write_table(df: DataFrame, path: str, layout: Layout | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` as a new version and return the stored rows."""
    table = StoredTable(df.sparkSession, path)
    table.replace(df, layout=layout)
    return table.read()


def write_tables(folder: str, tables: Mapping[str, DataFrame]) -> None:
    """Concurrently overwrite each table ``folder/name`` with its DataFrame as a new version."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(StoredTable(spark, f"{folder}/{name}").replace, df)
        for name, df in tables.items()
    ]
    run_concurrently(spark, writes)
