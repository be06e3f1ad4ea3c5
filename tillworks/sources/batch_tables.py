"""Incremental Parquet tables that apply each named batch exactly once.

Each batch is written to its own directory and then committed with a marker file in ``_applied``. Readers only see
committed batches, so an interrupted job leaves the table unchanged and a redelivered batch is skipped. Concurrent
writers are not supported.

Every ``fan_in`` batches are also compacted into one run sorted by key, every ``fan_in`` such runs into a larger one,
and so on. After n batches, a reader opens O(log n) runs and each row has been rewritten O(log n) times. The set of
runs is derived from n alone, so no operation needs to list the table's history.
"""

import logging
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, size, xxhash64
from pyspark.sql.types import StructField, StructType

from tillworks.functions.amounts import total
from tillworks.operators.groups import first_per_key
from tillworks.schemas import INT
from tillworks.sources.storage import exists, list_entry_names, touch

_log = logging.getLogger(__name__)

FAN_IN = 8

# A lookup reads whole Parquet pages and pushes down at most one key range between adjacent key boundaries.
ROWS_PER_PAGE = 1000
_KEY_BOUNDARY_COUNT = 128


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced OR tree; a long linear chain would overflow the planner's stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])


def _sample_keys(keys: DataFrame) -> DataFrame:
    """Sample keys uniformly by lowest hash. Resampling a union of samples is equivalent to sampling all their rows."""
    return keys.orderBy(xxhash64(*keys.columns)).limit(_KEY_BOUNDARY_COUNT)


@dataclass(frozen=True, eq=False)
class BatchTable:
    """An append-only table written in batches. Set ``key`` to enable lookups by key."""

    spark: SparkSession
    folder: str
    schema: StructType
    key: Sequence[str] = ()
    fan_in: int = FAN_IN

    def version_of(self, batch_id: str) -> int | None:
        """Return the zero-based table version a batch created, or None if the batch is not committed."""
        encoded_id = quote(batch_id, safe="")
        for version in map(
            int,
            list_entry_names(self.spark, f"{self.folder}/_attempts/batch-{encoded_id}"),
        ):
            if self._is_applied(version) and exists(
                self.spark, f"{self._path(version)}/_batch-{encoded_id}"
            ):
                return version
        return None

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._current(self._scan(self._runs(self._batch_count())))

    def read_batch(self, batch_id: str) -> DataFrame:
        """Read the rows written by a committed batch."""
        return self.spark.read.schema(self.schema).parquet(
            self._path(self.version_of(batch_id))
        )

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read a superset of the stored rows that match ``rows`` on the first key column, with their ``version``.

        Sampled key boundaries split the table into buckets of roughly equal size. The min/max key range of ``rows`` in
        each bucket is pushed down to the Parquet scan, which skips all other pages of the sorted runs. An isolated old
        key therefore costs one page per run. Only many keys spread across the whole key range cause a full scan.
        """
        runs = self._runs(self._batch_count())
        key_name = self.key[0]
        sample_paths = [
            f"{self._path(run[-1], 'merged')}/_keys/sample"
            for run in runs
            if len(run) > 1
        ]
        if not sample_paths:
            return self._scan(runs)
        key_sample = _sample_keys(
            self.spark.read.schema(StructType([self.schema[key_name]])).parquet(
                *sample_paths
            )
        )
        key = col(key_name)
        boundaries = lit([boundary for (boundary,) in key_sample.collect()])
        key_ranges = rows.groupBy(
            size(F.filter(boundaries, lambda boundary: boundary <= key))
        ).agg(F.min(key), F.max(key))
        return self._scan(runs).filter(
            _any_of([key.between(low, high) for _, low, high in key_ranges.collect()])
        )

    def write(self, batch_id: str, rows: DataFrame) -> None:
        """Append a batch, unless one with the same ID is already committed."""
        if self.version_of(batch_id) is not None:
            return
        version = self._batch_count()
        encoded_id = quote(batch_id, safe="")
        rows.to(self.schema).write.mode("overwrite").parquet(self._path(version))
        self._merge_runs(version)
        touch(self.spark, f"{self._path(version)}/_batch-{encoded_id}")
        if not exists(
            self.spark,
            attempt_path := f"{self.folder}/_attempts/batch-{encoded_id}/{version}",
        ):
            touch(self.spark, attempt_path)
        touch(self.spark, f"{self.folder}/_applied/{version}")
        _log.info("Batch %s is version %d of %s", batch_id, version, self.folder)

    def write_unseen(
        self, batch_id: str, rows: DataFrame, source: DataFrame
    ) -> DataFrame:
        """Insert and return the rows with new keys. If the batch is already committed, return the rows it inserted.

        ``source`` is the input that ``rows`` was derived from. It supplies the lookup keys at lower cost.
        """
        if self.version_of(batch_id) is None:
            self.write(
                batch_id, rows.join(self.read_near(source), list(self.key), "left_anti")
            )
        return self.read_batch(batch_id)

    def _current(self, versioned_df: DataFrame) -> DataFrame:
        return versioned_df.drop("version")

    def _path(self, version: int, kind: str = "batches") -> str:
        return f"{self.folder}/{kind}/version={version}"

    def _is_applied(self, version: int) -> bool:
        return exists(self.spark, f"{self.folder}/_applied/{version}")

    def _batch_count(self) -> int:
        bound = 1
        while self._is_applied(bound - 1):
            bound *= 2
        return bisect_left(
            range(bound - 1),
            True,
            lo=bound // 2,
            key=lambda version: not self._is_applied(version),
        )

    def _runs(self, batch_count: int) -> list[range]:
        """Return the version range of each run in a table with ``batch_count`` batches, newest first."""
        runs, run_size = [], 1
        while batch_count:
            while batch_count % (run_size * self.fan_in) == 0:
                run_size *= self.fan_in
            runs.append(range(batch_count - run_size, batch_count))
            batch_count -= run_size
        return runs

    def _scan(self, runs: Sequence[range]) -> DataFrame:
        """Read the given runs, tagging each row with the last ``version`` of its run."""
        schema = StructType([*self.schema, StructField("version", INT)])
        rows = self.spark.range(0).limit(0).to(schema)
        for kind, is_merged in (("batches", False), ("merged", True)):
            if paths := [
                self._path(run[-1], kind) for run in runs if (len(run) > 1) == is_merged
            ]:
                reader = self.spark.read.schema(schema).option(
                    "basePath", f"{self.folder}/{kind}"
                )
                rows = rows.union(reader.parquet(*paths))
        return rows

    def _merge_runs(self, version: int) -> None:
        """Compact the run that ``version`` completes, if any. Readers only see it once the version is committed."""
        target_run = self._runs(version + 1)[0]
        if len(target_run) == 1:
            return
        input_runs = [
            target_run[-1:],
            *(run for run in self._runs(version) if run.start >= target_run.start),
        ]
        rows = self._scan(input_runs)
        path = self._path(version, "merged")
        if self.key:
            rows = self._current(
                rows.repartitionByRange(*self.key)
            ).sortWithinPartitions(*self.key)
        writer = rows.drop("version").write.option(
            "parquet.page.row.count.limit", ROWS_PER_PAGE
        )
        writer.mode("overwrite").parquet(path)
        if self.key:
            keys = self.spark.read.schema(self.schema).parquet(path).select(self.key[0])
            _sample_keys(keys).write.parquet(f"{path}/_keys/sample")


@dataclass(frozen=True, eq=False)
class KeyedTable(BatchTable):
    """A merge-on-read table. Batches store only changed rows, and reads return the latest row per ``key``."""

    def merge(
        self, batch_id: str, updates: DataFrame, aggregates: Mapping[str, Column]
    ) -> None:
        """Upsert ``updates`` by aggregating them with the existing rows, unless the batch is already committed.

        ``updates`` has the table's columns and any number of rows per key. ``aggregates`` maps each non-key column
        to an aggregate expression over a key's updates and its existing row.
        """
        if self.version_of(batch_id) is not None:
            return
        rows = updates.to(self.schema)
        matched_df = self.read_near(rows).join(
            rows.select(*self.key).distinct(), list(self.key), "left_semi"
        )
        rows = rows.unionByName(self._current(matched_df))
        self.write(
            batch_id,
            rows.groupBy(*self.key).agg(
                *[expr.alias(name) for name, expr in aggregates.items()]
            ),
        )

    def add(self, batch_id: str, increments: DataFrame) -> None:
        """Update running totals by calling ``merge`` with a sum over every non-key column."""
        self.merge(
            batch_id,
            increments,
            {name: total(name) for name in self.schema.names if name not in self.key},
        )

    def _current(self, versioned_df: DataFrame) -> DataFrame:
        return first_per_key(versioned_df, self.key, [desc("version")]).drop("version")
