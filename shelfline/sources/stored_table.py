"""A Parquet table with atomic overwrite, append and upsert."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, shiftright
from pyspark.sql.types import StructType

from shelfline.operators.joins import keep_matches
from shelfline.operators.ordering import first_per_group
from shelfline.storage import folders
from shelfline.storage.scratch import create_session_folder

log = logging.getLogger(__name__)

# Per-version metadata file that records the live versions and the table definition.
STATE_FILE = "_table.json"
DEFINITION_FIELDS = ("schema", "key", "latest_by", "lookup")

# Small Parquet pages keep lookups cheap. The success marker is written separately, after the state file.
WRITE_OPTIONS = {
    "parquet.page.row.count.limit": "1000",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# A lookup predicate contains at most 2 ** RANGE_BITS hash ranges.
RANGE_BITS = 7


def get_schema_ddl(df: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def read_parquet(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    """Read Parquet folders. With no paths, return an empty DataFrame that Spark can optimize away."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else spark.createDataFrame([], schema).limit(0)
    )


def replace_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version of the Parquet table at ``path`` and return the version's path."""
    version_path = folders.get_next_version_path(df.sparkSession, path)
    df.write.parquet(version_path)
    log.info("wrote %s", version_path)
    return version_path


@dataclass
class StoredTable:
    """A versioned, merge-on-read table in which each load writes only its changes as a new version.

    Compaction is tiered: once more than ``max_changes`` live versions each cover the same number of
    loads, they are compacted into one. Over n loads, each row is rewritten O(log n) times and
    O(log n) versions are live. Concurrent writers are not supported.

    Attributes:
        schema: Table schema as a DDL string.
        key: Primary key columns. Without a key, loads are appended.
        latest_by: Ordering columns for deduplication. For each key, the row with the highest values
            is kept, with ties going to the latest load.
        lookup: Columns used for lookups; must be a subset of ``key`` if there is one. Files are sorted
            by the hash of these columns, so lookups can skip unrelated Parquet pages.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    latest_by: Sequence[str] = ()
    lookup: Sequence[str] = ()
    max_changes: int = 7
    _last_seen: int | None = field(default=None, init=False, repr=False)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._state()["live"])

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table, empty if it does not exist. Later loads do not affect the result.

        Args:
            keys_df: Key column values to filter by. Must include the ``lookup`` columns.
        """
        df = self._merged(self._state()["live"], keys_df)
        return df.filter(col("_removed").isNull()).drop("_hash", "_version", "_removed")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating the table if necessary."""
        self._publish(self._conform(df), [], 1, None)

    def load(
        self, df: DataFrame, remove: DataFrame | None = None, load_id: str | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key, or append it if the table has no key.

        Args:
            remove: Keys to delete, unless they also appear in ``df``.
            load_id: Idempotency key. Repeating the most recent ID, e.g. after a restart, is a no-op.
        """
        state = self._state()
        if load_id and load_id == state["load_id"]:
            return
        changes_df = self._conform(df)
        if remove is not None:
            if not self.key or self.latest_by:
                raise ValueError(
                    "rows can only be removed from a keyed table in which the latest load wins"
                )
            tombstones_df = remove.select(*self.key, lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn(
            "_version", lit(self._last_number() + 1).cast("bigint")
        )

        load_id = load_id or state["load_id"]
        merge_factor = self.max_changes + 1
        live_versions = self._publish(changes_df, state["live"], 1, load_id)
        while (
            len(live_versions) >= merge_factor
            and live_versions[-merge_factor]["loads"] == live_versions[-1]["loads"]
        ):
            base_versions, to_compact = (
                live_versions[:-merge_factor],
                live_versions[-merge_factor:],
            )
            # Keep tombstones while an older version may still contain the deleted rows.
            merged_df = self._merged(to_compact).filter(
                col("_removed").isNull() | bool(base_versions)
            )
            live_versions = self._publish(
                merged_df, base_versions, sum(v["loads"] for v in to_compact), load_id
            )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema))

    def _merged(
        self, versions: Sequence[dict], keys_df: DataFrame | None = None
    ) -> DataFrame:
        paths = [
            folders.get_version_path(self.path, version["number"])
            for version in versions
        ]
        df = read_parquet(
            self.spark,
            f"{self.schema}, _hash int, _version bigint, _removed boolean",
            paths,
        )
        if keys_df is not None and versions:
            df = keep_matches(
                df.filter(self._hash_ranges(keys_df)) if self.lookup else df, keys_df
            )
        if self.key and len(versions) > 1:
            df = first_per_group(
                df, self.key, [*map(desc, [*self.latest_by, "_version"]), "_removed"]
            )
        return df

    def _hash_ranges(self, keys_df: DataFrame) -> str:
        """Build a hash range predicate for Parquet pushdown. It is exact for a few keys and coarser for many."""
        hash_col = F.hash(*self.lookup)
        ranges = (
            keys_df.groupBy(shiftright(hash_col, 32 - RANGE_BITS))
            .agg(F.min(hash_col), F.max(hash_col))
            .collect()
        )
        return (
            " OR ".join(
                f"(_hash >= {low} AND _hash <= {high})" for _, low, high in ranges
            )
            or "false"
        )

    def _publish(
        self,
        df: DataFrame,
        base_versions: Sequence[dict],
        num_loads: int,
        load_id: str | None,
    ) -> list[dict]:
        """Commit a version covering ``num_loads`` loads on top of ``base_versions`` and return the live versions."""
        number = self._last_number() + 1
        path = folders.get_version_path(self.path, number)
        versions = [*base_versions, {"number": number, "loads": num_loads}]
        if self.lookup:
            df = df.withColumn("_hash", F.hash(*self.lookup)).sortWithinPartitions(
                "_hash"
            )
        df.write.options(**WRITE_OPTIONS).parquet(path)
        state = {
            "live": versions,
            "load_id": load_id,
            **{name: getattr(self, name) for name in DEFINITION_FIELDS},
        }
        folders.write_small_file(
            self.spark, f"{path}/{STATE_FILE}", json.dumps(state).encode()
        )
        folders.mark_finished(self.spark, path)
        log.info("wrote %s", path)
        return versions

    def _state(self) -> dict:
        for number in range(self._last_number(), 0, -1):
            path = folders.get_version_path(self.path, number)
            if folders.is_finished(self.spark, path):
                return _read_version_state(self.spark, path) or {
                    "live": [{"number": number, "loads": 1}],
                    "load_id": None,
                }
        return {"live": [], "load_id": None}

    def _last_number(self) -> int:
        """Return the highest version number, committed or not. List the folder once, then probe for new versions."""
        number = (
            folders.get_last_version_number(self.spark, self.path)
            if self._last_seen is None
            else self._last_seen
        )
        while folders.exists(
            self.spark, folders.get_version_path(self.path, number + 1)
        ):
            number += 1
        self._last_seen = number
        return number


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of a ``StoredTable`` or a plain versioned Parquet table."""
    version_path = folders.get_current_version_path(spark, path)
    state = _read_version_state(spark, version_path)
    return (
        StoredTable(spark, path, *map(state.get, DEFINITION_FIELDS)).read()
        if state
        else spark.read.parquet(version_path)
    )


def build_indexed_table(df: DataFrame, *lookup: str) -> StoredTable:
    """Materialize ``df`` as a temporary table indexed by ``lookup``. It is deleted when the application exits."""
    table = StoredTable(
        df.sparkSession,
        create_session_folder(df.sparkSession),
        get_schema_ddl(df),
        lookup=lookup,
    )
    table.replace(df)
    return table


def refresh_derived_table(
    detail_table: StoredTable,
    changes_df: DataFrame,
    derived_table: StoredTable,
    transform: Callable[[DataFrame], DataFrame],
    load_id: str | None = None,
) -> None:
    """Load changes into a detail table and recompute the affected groups in its derived table.

    Groups are defined by the ``lookup`` columns, which both tables must share. If the job stops between
    the two loads, retrying the same call completes the refresh.

    Args:
        changes_df: New detail rows. This DataFrame is evaluated several times.
        transform: Computes derived rows from complete groups of detail rows. Must process each group independently.
    """
    affected_keys_df = (
        changes_df.select(*detail_table.lookup) if derived_table.exists() else None
    )
    detail_table.load(changes_df, load_id=load_id)
    stale_df = (
        None if affected_keys_df is None else derived_table.read(affected_keys_df)
    )
    derived_table.load(
        transform(detail_table.read(affected_keys_df)), remove=stale_df, load_id=load_id
    )


def _read_version_state(spark: SparkSession, version_path: str) -> dict | None:
    """Read a version's state file, or return None if it has none, which means it is a full snapshot."""
    path = f"{version_path}/{STATE_FILE}"
    return (
        json.loads(folders.read_small_file(spark, path))
        if folders.exists(spark, path)
        else None
    )
