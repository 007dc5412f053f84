"""The shared storage root for the tables, reports and checkpoints of all jobs."""

import math
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.storage.files import VersionedDocument
from barhouse.storage.scratch import new_scratch_path
from barhouse.storage.table import Table, TableSpec

# Above this threshold, bucket count and bucket size both grow with the square root of the symbol count.
SINGLE_BUCKET_MAX_SYMBOLS = 1000


@dataclass(frozen=True, eq=False)
class Warehouse:
    """A collection of tables under `root`, a path on any file system that Spark can access.

    `view_prefix` namespaces SQL views when several warehouses share a session. `before_commit` is a
    hook called with the table name just before each commit, and may raise to abort it.
    `symbol_buckets` sets the bucket count for a new warehouse's bucketed tables; see `symbol_bucket`.
    """

    spark: SparkSession
    root: str
    view_prefix: str = ""
    before_commit: Callable[[str], None] | None = None
    symbol_buckets: int | None = None
    exposed: set[TableSpec] = field(default_factory=set, repr=False)
    # Versions committed by this instance and the folders they added, per table. Only these are eligible for cleanup.
    own_versions: dict[TableSpec, dict[int, set[str]]] = field(
        default_factory=lambda: defaultdict(dict), init=False
    )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch space."""
        return cls(spark, new_scratch_path(spark), f"scratch_{uuid4().hex[:8]}_")

    @property
    def bucket_count(self) -> int | None:
        """The number of symbol buckets: None until a bucketed table is first written, and fixed afterwards."""
        return self.document("layout").load().get("symbol_buckets")

    def symbol_bucket(self, df: DataFrame) -> Column | None:
        """Return the hash bucket expression for `symbol`, or None if there is only one bucket.

        Unless `symbol_buckets` is set, the bucket count is derived from the distinct symbols in the
        first `df` written: 1 for a thousand, 32 for a million, and 1,000 for a billion.
        """
        if not (num_buckets := self.bucket_count):
            num_buckets = self.symbol_buckets or _compute_bucket_count(
                df.agg(F.approx_count_distinct("symbol")).first()[0]
            )
            self.document("layout").save({"symbol_buckets": num_buckets}, after=0)
        return F.pmod(F.xxhash64("symbol"), num_buckets) if num_buckets > 1 else None

    def buckets_of(self, df: DataFrame) -> list[int] | None:
        """Return the bucket IDs of the symbols in `df`, for bucket pruning in `Table.read`."""
        bucket = self.symbol_bucket(df)
        return None if bucket is None else df.agg(F.collect_set(bucket)).first()[0]

    def holds(self, spec: TableSpec) -> bool:
        """Return whether the table exists."""
        return self.table(spec).exists()

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to the table defined by `spec`, which need not exist yet."""
        return Table(self, spec)

    def document(self, name: str) -> VersionedDocument:
        """Return a handle to a small JSON document, such as a journal or a model."""
        return VersionedDocument(self.spark, f"{self.root}/{name}")

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        table = self.table(spec)
        table.replace(df)
        return table.read()

    def view_name(self, spec: TableSpec) -> str:
        """Return the table's SQL view name."""
        return self.view_prefix + spec.name.replace("/", "_")

    def expose(self, spec: TableSpec) -> str:
        """Register the table as a temp view and return its name. Every commit through this instance refreshes it."""
        view = self.view_name(spec)
        self.table(spec).read().createOrReplaceTempView(view)
        self.exposed.add(spec)
        return view

    def together(self, *actions: Callable[[], object]) -> list:
        """Run independent Spark actions concurrently, wait for all to finish, and raise the first failure."""
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(action))
                for action in actions
            ]
        return [future.result() for future in futures]


def _compute_bucket_count(num_symbols: int) -> int:
    return max(math.ceil(math.sqrt(num_symbols / SINGLE_BUCKET_MAX_SYMBOLS)), 1)
