"""Consistent snapshot reads and atomic multi-table commits.

Parquet has no transactions, so data files are immutable. A job writes new directories and then
creates a single versioned manifest listing the paths of every table. Readers use the latest
manifest, so they see either all of a job's writes or none of them.
"""

import json
import logging
import os
from collections.abc import Iterable, Sequence
from functools import cached_property, partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnstile.functions.dates import month_label
from turnstile.operators.parallel import run_in_parallel
from turnstile.operators.rows import upsert_rows
from turnstile.schema import INPUT_TABLES, Table
from turnstile.sources.files import COMPRESSION, FileSystem
from turnstile.sources.scratch import new_folder
from turnstile.sources.writes import (
    Append,
    Replace,
    ReplaceMonths,
    ReplaceWithDeletes,
    Upsert,
    Write,
)

FolderPath = str | os.PathLike

MONTH_PARTITION = "month"

_log = logging.getLogger(__name__)


class Database:
    """A snapshot of the tables at the latest published version.

    ``data_dir`` is read-only and either contains one ``<table>.parquet`` per table or is the
    ``out_dir`` of earlier jobs. Changes are written to ``out_dir``, which defaults to a new
    directory under ``spark.checkpoint.dir``. Tables already published there take precedence, so
    jobs that share an ``out_dir`` build on each other's output.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: FolderPath,
        out_dir: FolderPath | None = None,
    ):
        self.spark = spark
        self._out_dir = self._absolute(out_dir) if out_dir else None
        data_dir = self._absolute(data_dir)
        input_manifest = self._latest_manifest(data_dir)
        output_manifest = self._latest_manifest(self._out_dir) if self._out_dir else {}
        self._manifest = {
            "version": output_manifest.get("version", 0),
            "source": input_manifest.get("source", data_dir),
            "tables": {
                **input_manifest.get("tables", {}),
                **output_manifest.get("tables", {}),
            },
            "batches": output_manifest.get("batches", {}),
        }
        self._unchanged = {
            name: {"schema": table.ddl, "paths": [f"{self.source_dir}/{name}.parquet"]}
            for name, table in INPUT_TABLES.items()
        }

    @cached_property
    def out_dir(self) -> str:
        return self._out_dir or self._absolute(new_folder(self.spark, "output").path)

    @property
    def source_dir(self) -> str:
        """The directory containing the feeds and unmodified source tables."""
        return self._manifest["source"]

    @property
    def published(self) -> list[str]:
        """The names of the tables that jobs have written."""
        return sorted(self._manifest["tables"])

    def has(self, name: str) -> bool:
        return self._entry(name) is not None

    def table(
        self,
        name: str,
        *,
        or_empty: str | None = None,
        months: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read a table using its declared schema.

        ``or_empty`` is the schema of the empty DataFrame to return if the table does not exist
        yet. ``months`` (yyyy-MM) selects the monthly partitions to read; it only prunes partitions
        and does not filter rows.
        """
        entry = self._entry(name)
        if entry is None:
            if or_empty is None:
                raise KeyError(f"no table named {name}")
            return self._read(or_empty, [])
        paths = entry["paths"]
        if months is not None:
            selected_months = {None, *months}
            paths = [
                path for path in paths if _partition_month(path) in selected_months
            ]
        df = self._read(entry["schema"], paths)
        if patch := entry.get("patch"):
            df = upsert_rows(
                df, self._read(entry["schema"], patch["paths"]), patch["key"]
            )
        return df

    def verify(self, *tables: Table) -> None:
        """Raise ``ValueError`` if a declared column is missing from the files or has the wrong type.

        A normal read would not detect a missing column because Spark fills it with nulls.
        """
        run_in_parallel(self.spark, *(partial(self._verify, table) for table in tables))

    def highest_id(self, table: Table) -> int:
        """Return the high-water mark for assigning new IDs, or 0 if there is none.

        The value is cached in the manifest entry so that later calls scan only newly appended
        files and any patch files.
        """
        entry = self._entry(table.name)
        if entry is None:
            return 0
        max_id, scanned_path_count = entry.get("highest_id", (None, 0))
        paths_to_scan = entry["paths"][scanned_path_count:] + entry.get(
            "patch", {}
        ).get("paths", [])
        if paths_to_scan:
            max_id_expr = F.greatest(F.max(table.key), F.lit(max_id))
            max_id = (
                self._read(entry["schema"], paths_to_scan).agg(max_id_expr).first()[0]
            )
            entry["highest_id"] = (max_id, len(entry["paths"]))
        return max_id or 0

    def last_batch(self, stream_name: str) -> int:
        """Return the stream's last published micro-batch ID, or -1 if there is none."""
        return self._manifest["batches"].get(stream_name, -1)

    def publish(self, *writes: Write, batches: dict[str, int] | None = None) -> None:
        """Write all changes, then commit them atomically.

        Raises ``FileExistsError`` if another job has published to ``out_dir`` in the meantime.
        """
        version = self._manifest["version"] + 1
        version_dir = f"{self.out_dir}/data/{version:08d}-{uuid4().hex}"
        write_tasks = [
            partial(self._write, write, f"{version_dir}/{write.table}")
            for write in writes
        ]
        new_entries = dict(
            zip(
                (write.table for write in writes),
                run_in_parallel(self.spark, *write_tasks),
            )
        )
        manifest = {
            "version": version,
            "source": self.source_dir,
            "tables": {**self._manifest["tables"], **new_entries},
            "batches": {**self._manifest["batches"], **(batches or {})},
        }
        path = f"{self.out_dir}/manifests/{version:08d}.json"
        FileSystem(self.spark, path).create_text(path, json.dumps(manifest, indent=1))
        self._manifest = manifest
        _log.info(
            "published %s as version %d of %s",
            ", ".join(new_entries),
            version,
            self.out_dir,
        )

    def _verify(self, table: Table) -> None:
        paths = self._entry(table.name)["paths"]
        if not paths:
            return
        column_types = dict(self.spark.read.parquet(*paths, mergeSchema=True).dtypes)
        for field in table.fields:
            if (
                actual_type := column_types.get(field.name, "missing")
            ) != field.spark_type:
                raise ValueError(
                    f"{table.name}.{field.name} is {actual_type}, not {field.spark_type}"
                )

    def _write(self, write: Write, table_dir: str) -> dict:
        """Write the files for one change, and return the table's new manifest entry."""
        if isinstance(write, ReplaceWithDeletes):
            self.highest_id(INPUT_TABLES[write.table])
        old_entry = self._entry(write.table) or {}
        month_of = write.month_of or old_entry.get("month_of")
        cluster_by = getattr(write, "cluster_by", ()) or old_entry.get("cluster_by", ())
        metadata = {"month_of": month_of, "cluster_by": list(cluster_by)}
        if "highest_id" in old_entry:
            metadata["highest_id"] = (old_entry["highest_id"][0], 0)
        match write:
            case _ if isinstance(write, Replace) or not old_entry:
                return metadata | self._save(
                    write.rows, table_dir, month_of, cluster_by
                )
            case Upsert():
                return metadata | self._patch(old_entry, write, table_dir)
            case Append():
                default_month_of = getattr(
                    INPUT_TABLES.get(write.table), "month_of", None
                )
                new_entry = self._save(
                    write.rows, table_dir, month_of or default_month_of, cluster_by
                )
                return {**old_entry, "paths": old_entry["paths"] + new_entry["paths"]}
            case ReplaceMonths():
                new_entry = self._save(write.rows, table_dir, month_of)
                replaced_months = {
                    *write.months,
                    *map(_partition_month, new_entry["paths"]),
                }
                retained_paths = [
                    path
                    for path in old_entry["paths"]
                    if _partition_month(path) not in replaced_months
                ]
                return {**old_entry, "paths": retained_paths + new_entry["paths"]}
        raise TypeError(f"unknown kind of write: {type(write).__name__}")

    def _patch(self, old_entry: dict, write: Upsert, table_dir: str) -> dict:
        """Write upserted rows to a merge-on-read patch.

        Compact the table once cumulative patch writes have cost as much as a full rewrite.
        """
        patch = old_entry.get("patch") or {
            "paths": [],
            "budget": self._size(old_entry["paths"]),
        }
        if patch["budget"] <= 0:
            merged_df = upsert_rows(self.table(write.table), write.rows, write.key)
            return self._save(
                merged_df, table_dir, write.month_of, old_entry.get("cluster_by", ())
            )
        patch_df = upsert_rows(
            self._read(old_entry["schema"], patch["paths"]), write.rows, write.key
        )
        paths = self._save(patch_df, table_dir)["paths"]
        remaining_bytes = patch["budget"] - self._size(paths)
        return {
            **old_entry,
            "patch": {
                "paths": paths,
                "key": list(write.key),
                "budget": remaining_bytes,
            },
        }

    def _save(
        self,
        df: DataFrame,
        table_dir: str,
        month_of: str | None = None,
        cluster_by: Sequence[str] = (),
    ) -> dict:
        schema = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in df.schema
        )
        partition_columns = [MONTH_PARTITION] if month_of else []
        if month_of:
            df = df.withColumn(MONTH_PARTITION, month_label(month_of))
        if cluster_by:
            sort_columns = [*partition_columns, *cluster_by]
            df = df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        df.write.partitionBy(*partition_columns).parquet(
            table_dir, compression=COMPRESSION
        )
        if not month_of:
            return {"schema": schema, "paths": [table_dir]}
        paths = [
            f"{table_dir}/{name}"
            for name in FileSystem(self.spark, table_dir).names(table_dir)
        ]
        return {
            "schema": schema,
            "paths": [path for path in paths if _partition_month(path)],
        }

    def _read(self, schema: str, paths: list[str]) -> DataFrame:
        if paths:
            return self.spark.read.schema(schema).parquet(*paths)
        null_columns = [
            F.lit(None).cast(f.dataType).alias(f.name)
            for f in StructType.fromDDL(schema)
        ]
        return self.spark.range(0).select(*null_columns).limit(0)

    def _entry(self, name: str) -> dict | None:
        return self._manifest["tables"].get(name) or self._unchanged.get(name)

    def _latest_manifest(self, base_dir: str) -> dict:
        fs = FileSystem(self.spark, base_dir)
        names = [
            name for name in fs.names(f"{base_dir}/manifests") if name.endswith(".json")
        ]
        return (
            json.loads(fs.read_text(f"{base_dir}/manifests/{names[-1]}"))
            if names
            else {}
        )

    def _size(self, paths: list[str]) -> int:
        return sum(FileSystem(self.spark, path).size(path) for path in paths)

    def _absolute(self, path: FolderPath) -> str:
        return FileSystem(self.spark, os.fspath(path)).absolute(os.fspath(path))


def _partition_month(path: str) -> str | None:
    """Return the month from a partition path, or None if it is not a monthly partition."""
    column, _, month = path.rpartition("/")[2].partition("=")
    return month if column == MONTH_PARTITION else None
