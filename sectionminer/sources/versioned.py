"""Versioned Parquet tables with append and upsert support.

Plain Parquet cannot be updated in place, and an interrupted overwrite loses the table. Each write therefore goes to a
new version folder, which is committed once Spark writes its ``_SUCCESS`` marker. Incomplete writes are ignored, retries
are detected by version number, and nothing is ever deleted. Concurrent writers are not supported.

Tiered compaction limits the number of folders a reader opens: consecutive folders are merged into one of the next
tier. A row is rewritten at most once per tier, and the number of tiers is logarithmic in the number of writes.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from sectionminer.runtime import broadcast_if_small, checkpoint
from sectionminer.sources.files import get_folder_size_bytes, is_complete, list_names
from sectionminer.sources.tables import create_empty_df, write_table

# Number of change folders in one tier that triggers compaction.
MAX_CHANGE_FOLDERS = 16

# Versions are sharded across parent folders, so finding the latest stays cheap after a stream has run for years.
_VERSIONS_PER_SHELF = 1000

_SNAPSHOT, _CHANGES = "snapshot", "changes"
# Captures the version and kind, plus the tier and first version for compacted changes.
_FOLDER_NAME_PATTERN = re.compile(
    rf"(\d+)-({_SNAPSHOT}|{_CHANGES})(?:-tier(\d+)-from(\d+))?-[0-9a-f]+"
)
_VERSION_COLUMN = "table_version"


class _VersionFolder(NamedTuple):
    version: int
    kind: str
    tier: int
    first_version: int
    path: str


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there is none."""
        return next((folder.version for folder in self._newest_first()), -1)

    def _newest_first(
        self, as_of: int | None = None, as_written: bool = False
    ) -> Iterator[_VersionFolder]:
        """Yield the table's committed folders, newest first. With ``as_written``, yield the original change folders."""
        max_version = float("inf") if as_of is None else as_of
        for shard in reversed(
            [name for name in list_names(self.spark, self.path) if name.isdigit()]
        ):
            for folder in (
                self._on_shelf(shard)
                if int(shard) * _VERSIONS_PER_SHELF <= max_version
                else ()
            ):
                is_eligible = not as_written or (folder.kind, folder.tier) == (
                    _CHANGES,
                    0,
                )
                if (
                    is_eligible
                    and folder.version <= max_version
                    and is_complete(self.spark, folder.path)
                ):
                    yield folder
                    max_version = folder.first_version - 1

    def _on_shelf(self, shard: str) -> list[_VersionFolder]:
        """List a shard's folders by descending version, with the widest version range first on ties."""
        folders = []
        for match in filter(
            None,
            map(
                _FOLDER_NAME_PATTERN.fullmatch,
                list_names(self.spark, f"{self.path}/{shard}"),
            ),
        ):
            version, kind, tier, from_version = match.groups()
            first_version = 0 if kind == _SNAPSHOT else int(from_version or version)
            folders.append(
                _VersionFolder(
                    int(version),
                    kind,
                    int(tier or 0),
                    first_version,
                    f"{self.path}/{shard}/{match[0]}",
                )
            )
        return sorted(
            folders, key=lambda folder: (-folder.version, folder.first_version)
        )

    def _current_folders(
        self, as_of: int | None = None
    ) -> dict[str, list[_VersionFolder]]:
        folders = list(self._newest_first(as_of))
        return {
            kind: [folder for folder in folders if folder.kind == kind]
            for kind in (_SNAPSHOT, _CHANGES)
        }

    def _full_tier(self) -> list[_VersionFolder]:
        """Return the change folders to compact, from the newest through the oldest in the lowest full tier, if any."""
        change_folders = self._current_folders()[_CHANGES]
        for tier in sorted({folder.tier for folder in change_folders}):
            indices = [
                index
                for index, folder in enumerate(change_folders)
                if folder.tier == tier
            ]
            if len(indices) >= MAX_CHANGE_FOLDERS:
                return change_folders[: indices[-1] + 1]
        return []

    def _write_merged(self, df: DataFrame, folders: Sequence[_VersionFolder]) -> None:
        self._write(
            df,
            folders[0].version,
            f"{_CHANGES}-tier{folders[-1].tier + 1}-from{folders[-1].first_version}",
        )

    def _scan(self, folders: Sequence[_VersionFolder]) -> DataFrame:
        storage_schema = StructType(
            [*self.schema, StructField(_VERSION_COLUMN, LongType())]
        )
        if not folders:
            return create_empty_df(self.spark, storage_schema)
        return self.spark.read.schema(storage_schema).parquet(
            *(folder.path for folder in folders)
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        columns = [col(field.name).cast(field.dataType) for field in self.schema]
        write_table(
            df.select(*columns, lit(version).cast("bigint").alias(_VERSION_COLUMN)),
            f"{self.path}/{version // _VERSIONS_PER_SHELF:08d}/{version:010d}-{kind}-{uuid.uuid4().hex[:12]}",
        )

    def _write_once(self, df: DataFrame, version: int | None, kind: str) -> None:
        current_version = self.version
        if version is None or version > current_version:
            self._write(df, current_version + 1 if version is None else version, kind)


class AppendTable(_VersionedTable):
    """An append-only table that stores each versioned batch exactly once."""

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append the rows, unless the table is already at or past ``version``."""
        self._write_once(df, version, _CHANGES)
        while folders := self._full_tier():
            self._write_merged(self._scan(folders), folders)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read all rows, or only those written up to and including version ``as_of``."""
        return self._scan(list(self._newest_first(as_of))).drop(_VERSION_COLUMN)


class KeyedTable(_VersionedTable):
    """A merge-on-read table that supports upserts by key. An upsert writes only the changed rows."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, schema)
        self.key = list(key)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with a new snapshot, unless it is already at or past ``version``."""
        self._write_once(df, version, _SNAPSHOT)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert each row, replacing all stored rows with its key, unless the table is already at or past ``version``.

        Keys in ``df`` must be unique and non-null. Compaction rewrites the whole table only once the accumulated
        changes are at least as large as the last snapshot.
        """
        self._write_once(df, version, _CHANGES)
        while folders := self._full_tier():
            by_kind = self._current_folders()
            sizes = {
                kind: sum(
                    get_folder_size_bytes(self.spark, folder.path)
                    for folder in by_kind[kind]
                )
                for kind in by_kind
            }
            if sizes[_CHANGES] >= sizes[_SNAPSHOT]:
                self._write(self.read(), folders[0].version, _SNAPSHOT)
            else:
                self._write_merged(self._newest_rows(folders), folders)

    def merge(
        self,
        df: DataFrame,
        agg_exprs: Sequence[Column],
        version: int,
        within: Column | None = None,
    ) -> None:
        """Aggregate the new rows with the stored rows of the same key using ``agg_exprs``, and upsert the result.

        ``within`` is a predicate that every row of ``df`` must satisfy. It is used to prune the scan of stored rows.
        """
        df = checkpoint(df.select(*self.schema.names))
        existing_df = self.read() if within is None else self.read().filter(within)
        matched_df = existing_df.join(
            broadcast_if_small(df.select(*self.key)), self.key, "left_semi"
        )
        self.upsert(
            matched_df.unionByName(df).groupBy(*self.key).agg(*agg_exprs), version
        )

    def add(
        self, counts: DataFrame, version: int, within: Column | None = None
    ) -> None:
        """Merge ``counts`` into the table by summing every non-key column."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.key
        ]
        self.merge(counts, sum_exprs, version, within)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as of version ``as_of``."""
        folders = self._current_folders(as_of)
        if not folders[_CHANGES]:
            return self._scan(folders[_SNAPSHOT]).drop(_VERSION_COLUMN)
        df = self._newest_rows(folders[_CHANGES])
        if folders[_SNAPSHOT]:
            unchanged_df = self._scan(folders[_SNAPSHOT]).join(
                self._scan(folders[_CHANGES]), self.key, "left_anti"
            )
            df = df.unionByName(unchanged_df.drop(_VERSION_COLUMN))
        return df

    def upserted(self, after: int, up_to: int) -> DataFrame:
        """Return the latest row for each key upserted in the version range ``(after, up_to]``."""
        folders = self._newest_first(up_to, as_written=True)
        return self._newest_rows(
            list(takewhile(lambda folder: folder.version > after, folders))
        )

    def _newest_rows(self, folders: Sequence[_VersionFolder]) -> DataFrame:
        df = self._scan(folders)
        if len(folders) > 1:
            latest_values = max_by(
                struct(*(name for name in df.columns if name not in self.key)),
                _VERSION_COLUMN,
            )
            df = (
                df.groupBy(*self.key)
                .agg(latest_values.alias("newest"))
                .select(*self.key, "newest.*")
            )
        return df.select(*self.schema.names)
