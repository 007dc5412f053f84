"""Tables with atomic commits.

Spark's built-in overwrite deletes the old files before the new ones exist, and cannot read from the
path it is overwriting. Instead, every change is written to a new folder, and a small manifest then
lists the folders that make up the table. Readers see either the old snapshot or the new one, and a
failed or interrupted write has no effect. Each table supports a single writer at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import islice
from pathlib import PurePosixPath
from typing import TYPE_CHECKING
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barhouse.storage import upserts
from barhouse.storage.files import VersionedDocument, Folder
from barhouse.storage.upserts import PartitionSizes, Reducer

if TYPE_CHECKING:
    from barhouse.storage.warehouse import Warehouse

Transform = Callable[[DataFrame], DataFrame]
Validator = Callable[[DataFrame], None]

_BUCKET_COLUMN = "symbol_bucket"

# The manifest tracks completed writes, so Spark's _SUCCESS marker is not needed.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Partitions are rewritten often. A symbol's consecutive bars are similar, so delta encoding compresses them well.
_PARTITION_WRITE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class TableSpec:
    """A table's path within the warehouse, DDL schema and storage layout.

    The first partition column must be non-null and low-cardinality, such as a month or run date.
    A `bucketed` table is further split by a hash of `symbol`. Each bucket within a partition is a
    physical partition, the smallest unit that a write can replace.
    """

    name: str
    columns: str
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    bucketed: bool = False


class Table:
    """A versioned warehouse table defined by a `TableSpec`.

    The `notes` passed to a write are metadata committed atomically with its rows, which lets a job
    track what it has already applied.
    """

    def __init__(self, warehouse: "Warehouse", spec: TableSpec):
        self.spec = spec
        self.location = f"{warehouse.root}/{spec.name}/data"
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._schema = StructType.fromDDL(spec.columns)
        self._contents = VersionedDocument(
            self._spark, f"{warehouse.root}/{spec.name}/contents"
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return self._contents.version() > 0

    def notes(self) -> dict:
        """Return the accumulated commit metadata, with the latest value for each key."""
        return self._contents.load().get("notes", {})

    def partitions(self) -> list[str]:
        """Return the distinct values of the first partition column as strings."""
        return sorted(self.folders_by_partition())

    def folders_by_partition(self, version: int | None = None) -> dict[str, list[str]]:
        """Map each value of the first partition column to its folders under `location`, oldest first."""
        grouped = {}
        for folder in self._folders(version):
            grouped.setdefault(
                _parse_partition_values(folder)[self.spec.partition_by[0]], []
            ).append(folder)
        return grouped

    def folder(self, name: str) -> Folder:
        """Return a handle for inspecting a data folder under `location`."""
        return Folder(self._spark, f"{self.location}/{name}")

    def read(
        self,
        partitions: Sequence | None = None,
        buckets: Sequence[int] | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Read the current snapshot or an earlier `version`. A table with no commits reads as empty."""
        folders = self._folders(version)
        if partitions is not None:
            folders = _filter_partition_folders(
                folders, self.spec.partition_by[0], partitions
            )
        return self._scan(
            folders
            if buckets is None
            else _filter_partition_folders(folders, _BUCKET_COLUMN, buckets)
        )

    def as_sql(self) -> str:
        """Return a query that resolves an unpartitioned table's latest commit, from any writer, on every run."""
        latest_folder_expr = (
            "get_json_object(string(max_by(content, path)), '$.folders[0]')"
        )
        return f"""
            WITH current AS (SELECT {latest_folder_expr} FROM binaryFile.`{self._contents.all_versions}`)
            SELECT {", ".join(self._schema.names)} FROM {self.spec.file_format}.`{self.location}`
            WHERE 'write=' || write = (SELECT * FROM current)"""

    def prepare(
        self, df: DataFrame, verify: Validator | None = None, **notes
    ) -> Callable[[], None]:
        """Stage `df` and return a callback that commits it as a full overwrite.

        `verify` is called on the staged rows first, and may raise to leave the table unchanged.
        """
        version = self._contents.version()
        staged_folders = self._write(df)
        if verify:
            verify(self._scan(staged_folders))
        return lambda: self._commit(version, staged_folders, notes)

    def replace(self, df: DataFrame, verify: Validator | None = None, **notes) -> None:
        """Overwrite the table, provided the staged rows pass `verify`."""
        self.prepare(df, verify, **notes)()

    def replace_partitions(self, df: DataFrame, partitions: Sequence, **notes) -> None:
        """Overwrite only the given partitions, emptying any that have no rows in `df`."""
        version = self._contents.version()
        partition_column = self.spec.partition_by[0]
        staged = self._write(df)
        if _filter_partition_folders(staged, partition_column, partitions) != staged:
            raise ValueError(
                f"Rows for {self.spec.name} lie outside the partitions to replace: {partitions}."
            )
        self._swap(
            version,
            _filter_partition_folders(
                self._folders(version), partition_column, partitions
            ),
            staged,
            notes,
        )

    def append(self, df: DataFrame, **notes) -> None:
        """Append rows without reading or rewriting existing data."""
        self._swap(self._contents.version(), [], self._write(df), notes)

    def rewrite(self, folders: list[str], transform: Transform) -> None:
        """Replace `folders` with the result of applying `transform` to their rows."""
        self._swap(
            self._contents.version(),
            folders,
            self._write(transform(self._scan(folders))),
            {},
        )

    def rewrite_into(self, folders: list[str], transform: Transform, *values) -> None:
        """Rewrite `folders` of an unbucketed table into the static partition given by `values`, which are not escaped.

        Each task streams its rows into one file, avoiding the sort that a partitioned write requires.
        """
        version = self._contents.version()
        columns = self.spec.partition_by
        segments = [
            f"write=w{uuid4().hex}",
            *(f"{name}={value}" for name, value in zip(columns, values, strict=True)),
        ]
        data_schema = StructType(
            [field for field in self._schema if field.name not in columns]
        )
        df = transform(self._scan(folders)).select(*data_schema.names).to(data_schema)
        df.write.save(
            "/".join([self.location, *segments]),
            self.spec.file_format,
            **_WRITE_OPTIONS,
        )
        self._swap(version, folders, ["/".join(segments[:2])], {})

    def part_sizes(
        self,
        df: DataFrame,
        batch_column: Column,
        keys: Sequence[str] = (),
        weight: Column | int = 1,
    ) -> dict[object, PartitionSizes]:
        """Compute upsert `sizes` per value of `batch_column` in one scan. Pass `keys` if the upsert uses a reducer.

        Each row of `df` counts as `weight` source rows.
        """
        source_df, partition_columns = self._with_parts(df)
        return upserts.part_sizes(
            source_df, partition_columns, batch_column, keys, weight
        )

    def upsert(
        self,
        df: DataFrame,
        keys: list[str],
        reducer: Reducer | None = None,
        sizes: PartitionSizes | None = None,
        **notes,
    ) -> DataFrame:
        """Upsert `df` on `keys`, which must be non-null and determine each row's physical partition.

        With a `reducer`, each key's existing and incoming rows are aggregated instead of replaced.
        `df` is counted first unless `sizes` is provided, and must not change once counted. Affected
        partitions are merged in one shuffle, and only those with inserts or updates are replaced.
        Returns the inserted and updated rows, with `is_new` true for inserts.
        """
        version = self._contents.version()
        source_df, partition_columns = self._with_parts(
            df if reducer else self._conformed(df)
        )
        if sizes is None:
            sizes = self.part_sizes(source_df, F.lit("all"), keys if reducer else ())[
                "all"
            ]
        row_counts = sizes.rows.copy()
        existing = [
            folder
            for folder in self._folders(version)
            if _get_partition_name(folder) in row_counts
        ]
        staged = []
        if row_counts:
            target_df, _ = self._with_parts(self._scan(existing))
            if existing:
                counts_df = (
                    target_df.groupBy(*partition_columns)
                    .count()
                    .select(upserts.partition_name(partition_columns), "count")
                )
                row_counts.update(dict(counts_df.collect()))
            if reducer and sizes.has_hot_key:
                source_df = reducer(
                    source_df, list(dict.fromkeys([*keys, *partition_columns]))
                )
            union_df = target_df.withColumn("is_stored", F.lit(True)).unionByName(
                source_df.withColumn("is_stored", F.lit(False)),
                allowMissingColumns=True,
            )
            union_df = upserts.repartition_for_upsert(
                union_df, partition_columns, keys, row_counts
            )
            group_keys = list(dict.fromkeys([*partition_columns, *keys, "cell"]))
            values = F.struct(
                *(name for name in self._schema.names if name not in group_keys)
            )
            merged_df = (
                upserts.combined(union_df, group_keys, values, reducer)
                if reducer
                else upserts.upsert_rows(union_df, group_keys, values)
            )
            extra_fields = [
                merged_df.schema[name]
                for name in (*partition_columns, "is_new")
                if name not in self._schema.names
            ]
            staged = self._save(
                merged_df.to(StructType([*self._schema, *extra_fields])),
                partition_columns,
            )
            staged = self._only_changed(staged) if existing else staged
        if staged or notes or not version:
            changed = set(map(_get_partition_name, staged))
            self._swap(
                version,
                [
                    folder
                    for folder in existing
                    if _get_partition_name(folder) in changed
                ],
                staged,
                notes,
            )
        return self._changes(staged)

    def superseded(self) -> list[str]:
        """List folders outside the current snapshot, for a retention job to delete while no writer is active."""
        active = set(self._folders())
        parents = {
            str(parent) for folder in active for parent in PurePosixPath(folder).parents
        } | {"."}
        listed = {
            str(PurePosixPath(parent, name))
            for parent in parents
            for name in self.folder(parent).names("*=*")
        }
        return [
            f"{self.location}/{folder}" for folder in sorted(listed - active - parents)
        ]

    def free_space(self, keep_versions: int = 1) -> None:
        """Delete versions and folders created by this run, retaining the latest `keep_versions` and their data."""
        owned = self._warehouse.own_versions[self.spec]
        retained = list(islice(self._contents.versions(), keep_versions))
        referenced = {
            folder for version in retained for folder in self._folders(version)
        }
        for version in [version for version in owned if version < retained[-1]]:
            self._contents.remove(version)
            added = owned.pop(version)
            if remaining := added & referenced:
                owned[version] = remaining
            for unused in (
                added - remaining
                if remaining
                else {folder.split("/")[0] for folder in added}
            ):
                Folder(self._spark, self.location).remove(unused)

    def _folders(self, version: int | None = None) -> list[str]:
        return self._contents.load(version).get("folders", [])

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(*self._schema.names).to(self._schema)

    def _with_parts(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Add the bucket column if needed, and return the DataFrame and its physical partition column names."""
        partition_columns = list(self.spec.partition_by[:1])
        if (
            self.spec.bucketed
            and (bucket := self._warehouse.symbol_bucket(df)) is not None
        ):
            return df.withColumn(_BUCKET_COLUMN, bucket), [
                *partition_columns,
                _BUCKET_COLUMN,
            ]
        return df, partition_columns

    def _changes(self, folders: list[str]) -> DataFrame:
        """Read the inserted and updated rows from the `folders` written by a single upsert."""
        return self._scan(
            [folder.split("/")[0] for folder in folders[:1]], "is_new BOOLEAN"
        ).dropna(subset="is_new")

    def _only_changed(self, staged: list[str]) -> list[str]:
        """Return the folders staged by an upsert that contain changes, and delete the rest."""
        changes_df, partition_columns = self._with_parts(self._changes(staged))
        partitions = {
            row.part
            for row in changes_df.select(upserts.partition_name(partition_columns))
            .distinct()
            .collect()
        }
        changed = [
            folder for folder in staged if _get_partition_name(folder) in partitions
        ]
        for unused in (
            {*staged} - {*changed}
            if changed
            else {folder.split("/")[0] for folder in staged}
        ):
            Folder(self._spark, self.location).remove(unused)
        return changed

    def _write(self, df: DataFrame) -> list[str]:
        """Write `df` to a new folder and return the folder of each physical partition written."""
        df, partition_columns = self._with_parts(self._conformed(df))
        if self.spec.bucketed:
            # Rebalance to avoid one small file per task in every partition. Spark splits oversized partitions.
            df = df.hint("rebalance", *map(F.col, partition_columns))
        return self._save(df, partition_columns)

    def _save(self, df: DataFrame, partition_columns: list[str]) -> list[str]:
        """Like `_write`, for a DataFrame that already has `partition_columns` and is distributed for writing."""
        options = _WRITE_OPTIONS | (
            _PARTITION_WRITE_OPTIONS if self.spec.bucketed else {}
        )
        folders = [f"write=w{uuid4().hex}"]
        partition_by = [*partition_columns, *self.spec.partition_by[1:]]
        df.write.save(
            f"{self.location}/{folders[0]}",
            self.spec.file_format,
            None,
            partition_by,
            **options,
        )
        for column in partition_columns:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in self.folder(folder).names(f"{column}=*")
            ]
        return folders

    def _swap(
        self, version: int, removed: list[str], added: list[str], notes: dict
    ) -> None:
        replaced = set(removed)
        self._commit(
            version,
            [folder for folder in self._folders(version) if folder not in replaced]
            + added,
            notes,
        )

    def _commit(self, version: int, folders: list[str], notes: dict) -> None:
        if self._warehouse.before_commit:
            self._warehouse.before_commit(self.spec.name)
        base_manifest = self._contents.load(version)
        self._contents.save(
            {"folders": folders, "notes": base_manifest.get("notes", {}) | notes},
            after=version,
        )
        self._warehouse.own_versions[self.spec][version + 1] = {*folders} - {
            *base_manifest.get("folders", [])
        }
        if self.spec in self._warehouse.exposed:
            self._warehouse.expose(self.spec)

    def _scan(self, folders: list[str], *extra_columns: str) -> DataFrame:
        ddl = ", ".join([self.spec.columns, *extra_columns])
        schema = StructType.fromDDL(ddl) if extra_columns else self._schema
        if not folders:
            return self._spark.range(0).limit(0).select().to(schema)
        reader = self._spark.read.schema(f"{ddl}, write STRING")
        paths = [f"{self.location}/{folder}" for folder in folders]
        return reader.load(
            paths, self.spec.file_format, basePath=self.location, mode="FAILFAST"
        ).to(schema)


def _get_partition_name(folder: str) -> str:
    """Return a folder's physical partition name, in the same format as `upserts.partition_name`."""
    return "/".join(list(_parse_partition_values(folder).values())[1:])


def _parse_partition_values(folder: str) -> dict[str, str]:
    """Parse a Hive-style path such as `write=w1f/bar_month=202506` into a column-to-value mapping."""
    return dict(segment.split("=", 1) for segment in folder.split("/"))


def _filter_partition_folders(
    folders: list[str], column: str, values: Sequence
) -> list[str]:
    selected_values = set(map(str, values))
    return [
        folder
        for folder in folders
        if _parse_partition_values(folder)[column] in selected_values
    ]
