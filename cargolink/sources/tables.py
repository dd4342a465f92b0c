"""Output tables with atomic multi-table commits.

Overwriting a Parquet folder in place corrupts it if the job fails midway. Instead, every write
goes to a new folder, and a small numbered JSON manifest in ``_commits`` then lists the folders
that make up each table. Readers use the latest commit, so they never see a partial change, and
output from failed attempts is never referenced. No files are deleted.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import and_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from cargolink.operators.joins import null_safe_semi_join
from cargolink.operators.sieve import split_by_bloom_filter, sparse_join
from cargolink.sources.files import Location

# Once a table has this many folders, its next change compacts the newest ones.
MAX_FOLDERS = 32

# Tables with lookup columns have this many partitions, each sorted by finer-grained buckets.
PARTS, BUCKETS_PER_PART = 16, 64

_UPSERT_FIELDS = [
    StructField("_version", LongType()),
    StructField("_removed", BooleanType()),
]
_LOOKUP_FIELDS = [
    StructField("_bucket", IntegerType()),
    StructField("part", IntegerType()),
]


@dataclass(frozen=True)
class Table:
    """The schema and layout of a stored table.

    Attributes:
        key: Key columns, required for upserts. Several rows may share a key.
        lookup: Columns used to hash-partition and bucket the rows, so that selective reads
            skip most files and pages. In a keyed table they must be key columns.
    """

    schema: StructType
    key: tuple[str, ...] = ()
    lookup: tuple[str, ...] = ()

    def bucket(self) -> Column:
        """Return the hash bucket expression for the lookup columns."""
        values = (col(name).cast(self.schema[name].dataType) for name in self.lookup)
        return pmod(xxhash64(*values), lit(PARTS * BUCKETS_PER_PART)).cast("int")


class TableSet:
    """A snapshot of the committed tables under one root folder, taken at construction.

    Attributes:
        version: The number of commits so far.
        label: The label of the latest commit, used by restarted jobs to detect completed work.
    """

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, Table]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables
        names = Location(spark, f"{self.root}/_commits").names()
        self.version = max(
            (int(name[:-5]) for name in names if name.endswith(".json")), default=0
        )
        manifest = (
            json.loads(self.commit_file(self.version).read_text())
            if self.version
            else {}
        )
        self.label: str | None = manifest.get("label")
        self.folders: dict[str, list[str]] = manifest.get("folders", {})

    def commit_file(self, version: int) -> Location:
        """Return the location of the commit manifest for ``version``."""
        return Location(self.spark, f"{self.root}/_commits/{version:010d}.json")

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's data folders, oldest first."""
        return [f"{self.root}/{name}/{folder}" for folder in self.folders.get(name, [])]

    def unused_paths(self) -> list[str]:
        """List unreferenced folders from old versions and failed writes, for retention cleanup."""
        return [
            f"{self.root}/{name}/{folder}"
            for name in self.tables
            for folder in Location(self.spark, f"{self.root}/{name}").names()
            if folder not in self.folders.get(name, [])
            and folder < f"{self.version + 1:010d}"
        ]

    def read(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """Read a table, returning an empty DataFrame if it was never written.

        If ``only`` is given, the table is null-safe semi-joined to it on all its columns. These
        must include the lookup columns, and in a keyed table they must be key columns.
        """
        table, paths = self.tables[name], self.paths(name)
        if not paths:
            return self.spark.createDataFrame([], table.schema).where(lit(False))
        df = _read_folders(self.spark, table, paths, only)
        return df.where(isnull("_removed")).select(table.schema.names)

    def expose(self, name: str, view_name: str) -> None:
        """Create or replace a catalog view of this version of a table, for SQL-only clients."""
        table, paths = self.tables[name], self.paths(name)
        columns = ", ".join(f"`{column}`" for column in table.schema.names)
        sources = [f"parquet.`{path.replace('`', '``')}`" for path in paths]
        nulls = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in table.schema
        )
        layers = [f"SELECT {', '.join(nulls)}, 0 AS _layer WHERE false"]
        for layer, source in enumerate(sources):
            predicate = "_removed IS NULL" if table.key and layer else "true"
            layers.append(
                f"SELECT {columns}, {layer} AS _layer FROM {source} WHERE {predicate}"
            )
        query = f"SELECT {columns} FROM ({' UNION ALL '.join(layers)})"
        if table.key and len(sources) > 1:
            key = f"struct({', '.join(f'`{column}`' for column in table.key)})"
            key_layers = " UNION ALL ".join(
                f"SELECT {key} AS _key, {layer} AS _later FROM {source}"
                for layer, source in enumerate(sources[1:], 1)
            )
            latest_layers = (
                f"SELECT _key, max(_later) AS _later FROM ({key_layers}) GROUP BY _key"
            )
            query += f" ANTI JOIN ({latest_layers}) ON {key} = _key AND _layer < _later"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")

    def begin(self) -> "Change":
        """Begin a transaction based on this version."""
        return Change(self)


class Change:
    """A transaction on a ``TableSet``. Its writes are not visible until ``commit``.

    Each table supports one write per transaction. Different tables may be written concurrently.
    """

    def __init__(self, base: TableSet):
        self._base = base
        self._version = base.version + 1
        self._folders = dict(base.folders)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite a table with ``rows``."""
        self._folders[name] = [self._write(name, rows.select(self._columns(name)))]

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to an unkeyed table."""
        self._add(name, rows.select(self._columns(name)))

    def upsert(
        self, name: str, rows: DataFrame, remove: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``, replacing all stored rows with matching keys.

        Stored rows for the keys in ``remove`` are deleted even if ``rows`` has no replacement.
        Only the delta is written; readers take each key from the newest folder that contains it.
        """
        if not self._base.folders.get(name):
            self.replace(name, rows)
            return
        delta_df = rows.select(
            *self._columns(name), lit(None).cast("boolean").alias("_removed")
        )
        if remove is not None:
            tombstones = remove.select(
                *self._base.tables[name].key, lit(True).alias("_removed")
            )
            delta_df = delta_df.unionByName(tombstones, allowMissingColumns=True)
        self._add(
            name, delta_df.withColumn("_version", lit(self._version).cast("bigint"))
        )

    def delete(self, name: str, keys: DataFrame) -> None:
        """Delete all stored rows that match one of the ``keys``."""
        self.upsert(name, self._base.read(name).where(lit(False)), remove=keys)

    def commit(self, label: str) -> TableSet:
        """Commit all writes atomically, failing if a conflicting commit is detected.

        This is not a lock: if the file system's rename overwrites, racing commits may both succeed.
        """
        base = self._base
        manifest = json.dumps({"label": label, "folders": self._folders}, indent=2)
        base.commit_file(self._version).create_text(manifest)
        return TableSet(base.spark, base.root, base.tables)

    def _columns(self, name: str) -> list[str]:
        return self._base.tables[name].schema.names

    def _add(self, name: str, rows: DataFrame) -> None:
        existing_folders = self._base.folders.get(name, [])
        if len(existing_folders) >= MAX_FOLDERS:
            existing_folders = self._merge_newest(name, existing_folders)
        self._folders[name] = [*existing_folders, self._write(name, rows)]

    def _merge_newest(self, name: str, folders: list[str]) -> list[str]:
        """Compact folders, skipping old ones that span more versions than all later ones combined.

        This limits write amplification: a row is rewritten only when its folder's version span
        at least doubles.
        """
        versions = [0, *(int(folder.partition("-")[0]) for folder in folders)]
        should_merge = [
            end - start <= versions[-1] - end for start, end in pairwise(versions[:-2])
        ]
        merge_start = [*should_merge, True].index(True)
        base = self._base
        df = _read_folders(
            base.spark, base.tables[name], base.paths(name)[merge_start:]
        )
        return [
            *folders[:merge_start],
            self._write(name, df if merge_start else base.read(name)),
        ]

    def _write(self, name: str, rows: DataFrame) -> str:
        table = self._base.tables[name]
        folder = f"{self._version:010d}-{uuid4().hex}"
        writer = rows.write
        if table.lookup:
            bucketed_df = rows.withColumns(
                {"_bucket": table.bucket(), "part": table.bucket() % PARTS}
            )
            sorted_df = bucketed_df.hint("rebalance", "part").sortWithinPartitions(
                "part", "_bucket"
            )
            writer = sorted_df.write.partitionBy("part")
        writer.parquet(f"{self._base.root}/{name}/{folder}", compression="zstd")
        return folder


def _read_folders(
    spark: SparkSession,
    table: Table,
    paths: Sequence[str],
    only: DataFrame | None = None,
) -> DataFrame:
    """Read rows and tombstones from ``paths``, keeping only the latest version of each key."""
    fields = [*table.schema, *_UPSERT_FIELDS]
    if table.lookup:
        reader = spark.read.schema(StructType([*fields, *_LOOKUP_FIELDS]))
        df = reduce(DataFrame.unionByName, map(reader.parquet, paths))
    else:
        df = spark.read.schema(StructType(fields)).parquet(*paths)
    if only is not None:
        if table.lookup:
            buckets = only.agg(collect_set(table.bucket())).first()[0]
            partitions = {bucket % PARTS for bucket in buckets}
            df = df.where(col("part").isin(partitions) & col("_bucket").isin(buckets))
        df = null_safe_semi_join(
            split_by_bloom_filter(df, only, only.columns).likely,
            only.distinct(),
            only.columns,
        )
    if not table.key or len(paths) == 1:
        return df
    return _get_latest_versions(
        df, table.key, int(paths[-1].rpartition("/")[2].partition("-")[0])
    )


def _get_latest_versions(
    rows: DataFrame, key: Sequence[str], final_version: int
) -> DataFrame:
    """Keep the latest version of each key, shuffling only older rows whose key was upserted.

    Null keys are common, so those rows are spread across partitions to avoid skew and get their
    latest version from a scalar subquery.
    """
    is_final_version = col("_version").eqNullSafe(final_version)
    is_null_key = reduce(and_, map(isnull, key))
    keyed_df = rows.withColumn("_key", when(~is_null_key, struct(*key)))
    upserts = keyed_df.where(isnotnull("_version"))
    max_version = F.max("_version").alias("_last")
    joined_df = sparse_join(
        keyed_df.where(~is_final_version),
        upserts.groupBy("_key").agg(max_version),
        "_key",
        "left",
    )
    latest_version = when(
        is_null_key, upserts.where(is_null_key).agg(max_version).scalar()
    ).otherwise(col("_last"))
    current_df = joined_df.where(col("_version").eqNullSafe(latest_version))
    return current_df.select(rows.columns).unionByName(rows.where(is_final_version))
