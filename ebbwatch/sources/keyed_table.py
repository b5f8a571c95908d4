"""Merge-on-read upserts on plain Parquet.

An upsert writes only the changed rows to a numbered revision directory, so its cost scales with the size
of the change rather than the table. To keep reads fast, recent revisions of similar size are periodically
compacted; the full table is rewritten only when the changes approach its size. A revision becomes visible
once committed and is then immutable, so an interrupted write loses no data and a replayed one is skipped.
Revisions superseded by compaction are no longer read and can be left to the storage retention policy.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by, struct

from ebbwatch.sources.storage import glob_paths, get_size_bytes
from ebbwatch.sources.tables import write_table

# Maximum number of keys to push down as an IN filter; larger sets use a semi join.
MAX_FILTER_KEYS = 1000


class _Revision(NamedTuple):
    number: int
    # The earliest revision number that this revision covers.
    since: int
    path: str


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table with ``keys`` as its non-null primary key. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    keys: Sequence[str]
    max_pending: int = 8

    def _live_revisions(self) -> list[_Revision]:
        """List the committed revisions that have not been superseded, oldest first."""
        revisions: list[_Revision] = []
        for marker in glob_paths(self.spark, f"{self.path}/revision-*/_SUCCESS"):
            dir_name, number, kind = re.search(
                r"/(revision-(\d+)-(\w+))/_SUCCESS$", marker
            ).groups()
            since = int(
                {"whole": 0, "changes": number}.get(kind, kind.removeprefix("since"))
            )
            revisions = [revision for revision in revisions if revision.number < since]
            revisions.append(_Revision(int(number), since, f"{self.path}/{dir_name}"))
        return revisions

    def _merged(self, dfs: Sequence[DataFrame]) -> DataFrame:
        base_df, *deltas = dfs
        if not deltas:
            return base_df
        deltas_with_age = (
            df.withColumn("_age", lit(age)) for age, df in enumerate(reversed(deltas))
        )
        union_df = reduce(DataFrame.unionByName, deltas_with_age)
        values = struct(*(name for name in base_df.columns if name not in self.keys))
        latest_df = (
            union_df.groupBy(*self.keys)
            .agg(min_by(values, "_age").alias("row"))
            .select(*self.keys, "row.*")
        )
        return (
            base_df.join(latest_df, list(self.keys), "left_anti")
            .unionByName(latest_df)
            .select(*base_df.columns)
        )

    def _read(self, revisions: Sequence[_Revision]) -> list[DataFrame]:
        base_df = self.spark.read.parquet(revisions[0].path)
        return [
            base_df,
            *(
                self.spark.read.schema(base_df.schema).parquet(revision.path)
                for revision in revisions[1:]
            ),
        ]

    def exists(self) -> bool:
        """Return whether the table has a committed revision."""
        return bool(self._live_revisions())

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        revisions = self._live_revisions()
        if not revisions:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return self._merged(self._read(revisions))

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows that match ``keys_df`` on the first key column.

        Files are sorted by key, so small lookups read few Parquet pages.
        """
        key = self.keys[0]
        values = [
            row[key] for row in keys_df.select(key).distinct().take(MAX_FILTER_KEYS + 1)
        ]
        if len(values) <= MAX_FILTER_KEYS:
            return self.read().filter(col(key).isin(values))
        return self.read().join(keys_df, key, "left_semi")

    def _next_number(self, revisions: Sequence[_Revision]) -> int:
        return revisions[-1].number + 1 if revisions else 0

    def _write(self, df: DataFrame, number: int, kind: str) -> None:
        write_table(
            df.sortWithinPartitions(*self.keys),
            f"{self.path}/revision-{number:09d}-{kind}",
        )

    def _worth_folding(self, revisions: Sequence[_Revision]) -> Sequence[_Revision]:
        """Select the revisions to compact.

        Starts with the latest two and adds earlier ones while each is at most twice the total size of those after it.
        """
        sizes = [get_size_bytes(self.spark, revision.path) for revision in revisions]
        start = max(len(revisions) - 2, 0)
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return revisions[start:]

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, self._next_number(self._live_revisions()), "whole")

    def upsert(self, df: DataFrame, revision: int | None = None) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same key.

        Streams pass their batch ID as ``revision``, so that a batch replayed after a restart is ignored.
        """
        live_revisions = self._live_revisions()
        number = self._next_number(live_revisions) if revision is None else revision
        if number < self._next_number(live_revisions):
            return
        if len(live_revisions) <= self.max_pending:
            self._write(df, number, "changes" if live_revisions else "whole")
        else:
            to_compact = self._worth_folding(live_revisions)
            kind = (
                "whole"
                if len(to_compact) == len(live_revisions)
                else f"since{to_compact[0].since}"
            )
            self._write(self._merged([*self._read(to_compact), df]), number, kind)
