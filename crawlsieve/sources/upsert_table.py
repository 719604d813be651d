"""Atomic upserts on plain Parquet."""

import math
import time
from collections import defaultdict
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from crawlsieve.errors import MissingInputError
from crawlsieve.scaling.scratch import write_measured
from crawlsieve.sources import storage


class UpsertTable:
    """A merge-on-read table that supports a single writer and concurrent readers.

    Each upsert writes a new folder under ``parts``, then commits a manifest under ``versions`` that
    lists the active parts. Readers see the previous snapshot until the manifest is committed.

    ``merge`` reduces rows to one per key, and must give the same result regardless of row order or
    duplicates. Changes are stored as separate parts and merged on read, so the cost of an upsert
    depends only on its own rows. Compaction is size-tiered: once ``parts_per_tier`` similarly sized
    parts accumulate, only those are compacted into one. This keeps write amplification logarithmic
    and avoids rewriting large parts for small upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge: Callable[[DataFrame], DataFrame],
        parts_per_tier: int = 8,
    ):
        self._spark = spark
        self._folder = folder
        self._merge = merge
        self._parts_per_tier = parts_per_tier
        # When each part written by this instance was superseded; infinity while it is still active.
        self._superseded_at: dict[str, float] = {}

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return bool(self._current()["parts"])

    def labels(self) -> list[str]:
        """Return the labels of committed upserts, in commit order."""
        return self._current()["labels"]

    def read(self) -> DataFrame:
        """Read the latest committed snapshot of the table."""
        manifest = self._current()
        if not manifest["parts"]:
            raise MissingInputError(f"nothing has been stored in {self._folder}")
        df = self._read_parts(manifest)
        return df if len(manifest["parts"]) == 1 else self._merge(df)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Merge ``df`` into the table and record ``label`` in the same commit."""
        manifest = self._commit(
            self._current(), [], df, [] if label is None else [label]
        )
        while tier_parts := self._full_tier(manifest):
            manifest = self._fold(manifest, tier_parts)

    def compact(self) -> None:
        """Compact all parts into one so that reads need no merge."""
        manifest = self._current()
        if len(manifest["parts"]) > 1:
            self._fold(manifest, manifest["parts"])

    def expire(self, retention: timedelta = timedelta(days=1)) -> None:
        """Delete parts written by this instance that were superseded at least ``retention`` ago.

        ``retention`` must exceed the longest read. Parts from earlier runs remain in ``unused_parts``.
        """
        cutoff = time.monotonic() - retention.total_seconds()
        for part in [
            part
            for part, superseded_at in self._superseded_at.items()
            if superseded_at <= cutoff
        ]:
            fs, fs_path = storage.hadoop_path(self._spark, self._part_folder(part))
            fs.delete(fs_path, True)
            del self._superseded_at[part]

    def unused_parts(self) -> list[str]:
        """List folders orphaned by old versions and interrupted upserts, for the table owner to expire."""
        parts_folder = storage.join(self._folder, "parts")
        active_parts = self._current()["parts"]
        names = storage.list_child_names(self._spark, parts_folder)
        return [
            storage.join(parts_folder, name)
            for name in names
            if name not in active_parts
        ]

    def _full_tier(self, manifest: dict) -> list[str]:
        """Return the parts in a size tier that is ready for compaction, or an empty list."""
        tiers = defaultdict(list)
        fanout = self._parts_per_tier
        for part in manifest["parts"]:
            tiers[int(math.log(manifest["rows"].get(part) or 1, fanout))].append(part)
        return next((parts for parts in tiers.values() if len(parts) >= fanout), [])

    def _fold(self, manifest: dict, parts: list[str]) -> dict:
        return self._commit(
            manifest, parts, self._read_parts(manifest | {"parts": parts}), []
        )

    def _commit(
        self,
        manifest: dict,
        replaced_parts: list[str],
        df: DataFrame,
        labels: list[str],
    ) -> dict:
        """Write ``df`` as a new part, then commit a manifest in which it supersedes ``replaced_parts``."""
        part = storage.generate_unique_name()
        version = manifest["version"] + 1
        merged_df = self._merge(df)
        folder = self._part_folder(part)
        metrics = write_measured(
            merged_df, lambda part_df: part_df.write.parquet(folder), rows=count("*")
        )
        parts = [
            name for name in [*manifest["parts"], part] if name not in replaced_parts
        ]
        row_counts = manifest.get("rows", {}) | {part: metrics["rows"]}
        new_manifest = {
            "version": version,
            "parts": parts,
            "rows": {name: row_counts.get(name) for name in parts},
            "labels": manifest["labels"] + labels,
            "schema": merged_df.schema.jsonValue(),
        }
        path = storage.join(self._folder, "versions", f"{version:010d}.json")
        storage.write_note(self._spark, path, new_manifest)
        owned_parts = self._superseded_at.keys() & set(replaced_parts)
        self._superseded_at |= dict.fromkeys(owned_parts, time.monotonic()) | {
            part: math.inf
        }
        return new_manifest

    def _part_folder(self, part: str) -> str:
        return storage.join(self._folder, "parts", part)

    def _current(self) -> dict:
        versions_folder = storage.join(self._folder, "versions")
        names = storage.list_child_names(self._spark, versions_folder)
        if not names:
            return {"version": 0, "parts": [], "labels": []}
        return storage.read_metadata(
            self._spark, storage.join(versions_folder, names[-1])
        )

    def _read_parts(self, manifest: dict) -> DataFrame:
        folders = map(self._part_folder, manifest["parts"])
        return self._spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *folders
        )
