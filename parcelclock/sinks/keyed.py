"""Merge-on-read upserts into plain Parquet, with a cost that scales with batch size, not table size.

Parquet does not support in-place updates, and rewriting a large table for every small batch does not
scale. Each batch therefore stores only its inserts and updates, and reads merge the versions of each
key. A batch becomes visible once its commit marker exists, and committed files are immutable:
an interrupted write leaves the table unchanged, and a replayed batch is skipped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from parcelclock.operators.joins import lookup_join
from parcelclock.operators.ranking import get_latest_per_key
from parcelclock.operators.unions import union_all
from parcelclock.paths import Folder, SharedPath
from parcelclock.sinks.ordered import build_pushdown_filter, write_sorted

_COMMITTED = "_committed"


class KeyedTable:
    """A table with one row per key, built by upserting batches numbered 0, 1, 2, ...

    ``combine`` reduces the rows of each key to one, for example by earliest time or by sum. It
    must be associative and commutative. By default, rows are deduplicated on all columns.
    Every ``fan_in`` batches are compacted into one segment directory, and so on in tiers, so reads
    open few directories even with a long history. Files are sorted by ``keys`` to enable data
    skipping on key lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Folder,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        fan_in: int = 16,
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.keys = list(keys)
        self.path = SharedPath(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.combine = combine or (lambda df: df.to(self.schema).distinct())
        self.fan_in = fan_in

    def next_batch(self) -> int:
        """Return the next batch ID, which equals the number of committed batches."""
        return max((segment.stop for segment in self._parts()), default=0)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Insert new keys and update existing ones. Return False if the batch is already committed.

        ``batch_id`` defaults to the next ID, which is safe when ``combine`` is idempotent. An
        additive ``combine`` needs an explicit ID so that replays can be detected.
        """
        expected_id = self.next_batch()
        if batch_id is not None and batch_id < expected_id:
            return False
        if batch_id is not None and batch_id > expected_id:
            raise ValueError(
                f"{self.path} needs batch {expected_id} before batch {batch_id}"
            )
        self._commit(range(expected_id, expected_id + 1), df)
        self._consolidate(expected_id + 1)
        return True

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch, one row per key, without merging it with earlier batches."""
        return self._scan([range(batch_id, batch_id + 1)])

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``.

        ``matching`` holds a single key column; only rows with those keys are merged and returned.
        """
        segments = self._live_parts(before)
        df = self._scan(segments)
        if matching is not None and segments:
            (key,) = matching.columns
            df = lookup_join(
                df.filter(build_pushdown_filter(matching)),
                matching.distinct(),
                key,
                "inner",
            )
        return (self.combine(df) if len(segments) > 1 else df).to(self.schema)

    def around(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Read all versions of the given keys stored before a batch. Nearby keys may be included."""
        return self._scan(self._live_parts(before)).filter(
            build_pushdown_filter(keys_df)
        )

    def touched(self, batch_id: int, key: str) -> DataFrame:
        """Return the rows whose ``key`` appears in the given batch, as of that batch's commit."""
        if batch_id == 0:
            return self.batch(0)
        return self.read(before=batch_id + 1, matching=self.batch(batch_id).select(key))

    def superseded(self, keep_before: Sequence[int] = (1,)) -> list[SharedPath]:
        """List expirable directories: those not needed for current reads or to replay the last batch.

        The snapshot preceding each batch in ``keep_before`` is retained; by default, this is the
        initial load.
        """
        last_batch_id = self.next_batch() - 1
        retained_segments = {range(last_batch_id, last_batch_id + 1)}
        for before in (None, last_batch_id, *keep_before):
            retained_segments.update(self._live_parts(before))
        return [
            self._folder(segment)
            for segment in self._parts()
            if segment not in retained_segments
        ]

    def _consolidate(self, num_batches: int) -> None:
        segment_size = 1
        while num_batches % (segment_size * self.fan_in) == 0:
            segment_size *= self.fan_in
        if segment_size > 1:
            merged_segment = range(num_batches - segment_size, num_batches)
            self._commit(
                merged_segment,
                self._scan(
                    [s for s in self._live_parts() if s.start in merged_segment]
                ),
            )

    def _commit(self, segment: range, df: DataFrame) -> None:
        folder = self._folder(segment)
        write_sorted(
            self.combine(df).to(self.schema), self.keys, folder, apart=len(segment) > 1
        )
        (folder / _COMMITTED).write_text()

    def _scan(self, segments: Sequence[range]) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(
            *(str(self._folder(s)) for s in segments)
        )
        return df if segments else df.limit(0)

    def _folder(self, segment: range) -> SharedPath:
        return self.path / f"batches-{segment.start:010d}-{segment[-1]:010d}"

    def _parts(self) -> list[range]:
        bounds = (name.split("-")[1:] for name in self.path.folders_with(_COMMITTED))
        return [range(int(first), int(last) + 1) for first, last in bounds]

    def _live_parts(self, before: int | None = None) -> list[range]:
        """Return the fewest committed segments that cover each batch exactly once."""
        segments = self._parts()
        end = max((segment.stop for segment in segments), default=0)
        end, live_segments, start = end if before is None else min(before, end), [], 0
        while start < end:
            candidates = [
                segment
                for segment in segments
                if segment.start == start and segment.stop <= end
            ]
            if not candidates:
                raise FileNotFoundError(
                    f"{self.path} no longer holds batch {start} apart from later ones"
                )
            live_segments.append(max(candidates, key=len))
            start = live_segments[-1].stop
        return live_segments


class ReplacingTable:
    """A last-write-wins keyed table in which later batches overwrite or delete earlier rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: Folder,
        schema: str,
        keys: Sequence[str],
        fan_in: int = 16,
    ):
        self.keys = list(keys)
        self.versions = KeyedTable(
            spark,
            path,
            f"{schema}, _batch bigint, _present boolean",
            lambda df: get_latest_per_key(df, keys, ["_batch", "_present"]),
            fan_in,
            keys,
        )

    def upsert(
        self, df: DataFrame, batch_id: int, withdraw: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, and delete the keys in ``withdraw`` that do not appear in ``df``."""
        changes = [df.withColumn("_present", lit(True))]
        if withdraw is not None:
            changes.append(withdraw.select(*self.keys, lit(False).alias("_present")))
        self.versions.upsert(
            union_all(changes).withColumn("_batch", lit(batch_id)), batch_id
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row per key, excluding tombstones. See ``KeyedTable.read``."""
        return (
            self.versions.read(before, matching)
            .filter("_present")
            .drop("_batch", "_present")
        )
