"""Published tables on plain Parquet: creation, whole replacement and keyed upserts.

Each published table is a view in the session catalog (``ethereum.*`` and the
market namespaces) over a versioned backing table. Every change writes its rows
to fresh folders first and then repoints the view in one catalog operation, so
readers see the old or the new table, never a mix, and a failed change leaves
the old one readable. A replacement writes the whole table. An upsert rewrites
only the partitions its keys fall in; the next version is made of these and of
the folders of all other partitions. Only ``append`` adds files to the folders
of the current version. No stored file is overwritten or deleted.

Where a key does not tell its partition, as with hashes, a table of keys and
partitions, bucketed by key, is kept beside the table, so that an upsert finds
the stored rows of its keys without shuffling all stored keys.

A warehouse with a given root also notes there where each table's rows lie, so
a later session, whose catalog may be empty, opens it by that location alone.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from dataclasses import dataclass, field
from functools import reduce
from typing import Callable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockscope.schemas import (BLOCK_METRICS, BLOCKS, CONTRACTS, DAILY_METRICS, LOAD_ERRORS, LOGS, NETWORK_HISTORY,
                                PRICE_HISTORY, RECEIPTS, SHILLER_PE, TOKEN_TRANSFERS, TOKENS, TRANSACTIONS)
from blockscope.session import fresh_dir, shared_dir

#: Namespaces of the published tables.
NAMESPACES = ("ethereum", "coinmarketcap", "coinmetrics", "multpl")

#: Block numbers per partition of the block table (about two weeks of mainnet blocks).
DEFAULT_BLOCK_BUCKET = 100_000


@dataclass(frozen=True)
class TableSpec:
    """A published table: name, schema, key, physical partition column and sort order."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    partition: str | None = None
    partition_expr: Callable[["Warehouse"], Column] | None = None
    sort_by: tuple[str, ...] = field(default_factory=tuple)
    #: Range-partition writes on the sort key (large tables); otherwise one task per partition value.
    range_layout: bool = False
    #: The key fixes the partition, so a key's stored row can only lie where its new row goes.
    key_fixes_partition: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


BLOCK_TABLE = TableSpec(
    "ethereum.aggregate_transaction_metrics_by_block", BLOCK_METRICS, ("block_number",),
    "block_bucket",
    lambda wh: F.floor(F.col("block_number") / F.lit(wh.block_bucket)).cast("bigint"),
    ("block_number",), key_fixes_partition=True)

DAY_TABLE = TableSpec(
    "ethereum.aggregate_metrics_by_day", DAILY_METRICS, ("day",),
    "day_month", lambda wh: F.trunc(F.col("day").cast("date"), "month"), ("day",),
    key_fixes_partition=True)

PRICE_TABLE = TableSpec("coinmarketcap.ethereum_usd_price_history", PRICE_HISTORY, ("day",),
                        sort_by=("day",))
NETWORK_TABLE = TableSpec("coinmetrics.ethereum_usd_price_history", NETWORK_HISTORY, ("day",),
                          sort_by=("day",))
SHILLER_TABLE = TableSpec("multpl.shiller_pe", SHILLER_PE, ("month",), sort_by=("month",))



def _by_block(name: str, schema: T.StructType, key: tuple[str, ...], number: str = "block_number") -> TableSpec:
    """A large chain table, stored by runs of block numbers."""
    return TableSpec(f"ethereum.{name}", schema, key, "block_bucket",
                     lambda wh: F.floor(F.col(number) / F.lit(wh.block_bucket)).cast("bigint"), (number,),
                     range_layout=True)


#: Loaded chain tables and the quarantine of rejected input lines.
TRANSACTIONS_TABLE = _by_block("transactions", TRANSACTIONS, ("hash",))
BLOCKS_TABLE = _by_block("blocks", BLOCKS, ("hash",), "number")
RECEIPTS_TABLE = _by_block("receipts", RECEIPTS, ("transaction_hash",))
LOGS_TABLE = _by_block("logs", LOGS, ("transaction_hash", "log_index"))
TOKEN_TRANSFERS_TABLE = _by_block("token_transfers", TOKEN_TRANSFERS, ("transaction_hash", "log_index"))
CONTRACTS_TABLE = _by_block("contracts", CONTRACTS, ("address",))
TOKENS_TABLE = TableSpec("ethereum.tokens", TOKENS, ("address",), sort_by=("address",))
LOAD_ERRORS_TABLE = TableSpec("ethereum.load_errors", LOAD_ERRORS, ())


#: Where a version's rows lie, all noted ``at`` one time: a whole table (``part`` null), or each of its partitions.
PLACES = T.StructType([T.StructField("name", T.StringType()), T.StructField("at", T.LongType()),
                       T.StructField("backing", T.StringType()), T.StructField("part", T.StringType()),
                       T.StructField("folder", T.StringType())])

#: How partition folders spell a null value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _is_one_of(column: Column, values: set) -> Column:
    """Membership in a small set of values that may include null."""
    known = column.isin([v for v in values if v is not None])
    return known | column.isNull() if None in values else known


class Warehouse:
    """Published tables below one shared folder, exposed as catalog views.

    ``root`` should be a shared, durable folder; by default a new folder under
    the session's ``spark.checkpoint.dir`` is used. A warehouse under a given
    root can be opened again by later sessions.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 block_bucket: int = DEFAULT_BLOCK_BUCKET):
        self.spark = spark
        self.durable = root is not None
        self.root = (root or fresh_dir(spark, "warehouse")).rstrip("/")
        self.block_bucket = block_bucket
        self.id = hashlib.sha1(self.root.encode()).hexdigest()[:8]
        self._current: dict[str, str] = {}
        self._namespaces_ready = False
        shared_dir(spark)

    # -- catalog -----------------------------------------------------------------
    def create_namespaces(self) -> None:
        if self._namespaces_ready:
            return
        for ns in NAMESPACES:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{self.root}/{ns}.db'")
        self._namespaces_ready = True

    def exists(self, spec: TableSpec) -> bool:
        """True when this warehouse (same root) has published the table.

        A view of the same name published by a warehouse with another root is
        not adopted; publishing here repoints the view.
        """
        if spec.name in self._current:
            return True
        if self.spark.catalog.tableExists(spec.name):
            props = self.spark.sql(f"SHOW TBLPROPERTIES {spec.name} ('blockscope.backing')").collect()
            backing = props[0]["value"] if props else ""
            if f"__w{self.id}_" in backing and self.spark.catalog.tableExists(backing):
                self._current[spec.name] = backing
                return True
        return self.durable and self._reopen(spec)

    def _note_places(self, spec: TableSpec, backing: str, places: dict[str | None, str]) -> None:
        """Write down, in one small file, where the rows of a published version lie."""
        if self.durable:
            now = time.time_ns()
            rows = [(spec.name, now, backing, part, folder) for part, folder in places.items()]
            self.spark.createDataFrame(rows, PLACES).coalesce(1).write.mode("append").parquet(f"{self.root}/places")

    def _reopen(self, spec: TableSpec) -> bool:
        """Register a table that an earlier session published under this root; false when none did."""
        try:
            noted = self.spark.read.schema(PLACES).parquet(f"{self.root}/places")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        of_table = noted.where(F.col("name") == spec.name)
        places = of_table.join(of_table.agg(F.max("at").alias("at")), "at").collect()
        if not places:
            return False
        backing = places[0]["backing"]
        self.create_namespaces()
        if not self.spark.catalog.tableExists(backing):
            self._register(spec, backing, {p["part"]: p["folder"] for p in places})
        self._point_view(spec, backing)
        return True

    def _register(self, spec: TableSpec, backing: str, folders: dict[str | None, str]) -> None:
        """Create a catalog table over rows that are written already: one folder, or one per partition."""
        stored = self._with_partition(spec, self.spark.createDataFrame([], spec.schema)).schema
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored)
        layout = f"PARTITIONED BY (`{spec.partition}`) " if spec.partition else ""
        location = folders.get(None, f"{self.root}/{backing.replace('.', '/')}")
        self.spark.sql(f"CREATE TABLE {backing} ({columns}) USING parquet {layout}LOCATION '{location}'")
        if spec.partition and None in folders:
            self.spark.sql(f"ALTER TABLE {backing} RECOVER PARTITIONS")
        elif folders:
            parts = [f"PARTITION ({spec.partition} = {'NULL' if part == NULL_PARTITION else repr(part)}) LOCATION '{folder}'"
                     for part, folder in folders.items()]
            self.spark.sql(f"ALTER TABLE {backing} ADD {' '.join(parts)}")

    @staticmethod
    def _folders(stored: DataFrame) -> dict[str | None, str]:
        """The folder of each partition that has files, by the value in the folder's name."""
        folders = {unquote(file).rsplit("/", 1)[0] for file in stored.inputFiles()}
        return {folder.rsplit("=", 1)[1]: folder for folder in folders}

    def _point_view(self, spec: TableSpec, backing: str) -> None:
        cols = ", ".join(f"`{c}`" for c in spec.columns)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {spec.name} TBLPROPERTIES ('blockscope.backing' = '{backing}') "
            f"AS SELECT {cols} FROM {backing}")
        self._current[spec.name] = backing

    def backing(self, spec: TableSpec) -> str:
        """Name of the backing table the view currently points at.

        Tracked by this warehouse; for a view published earlier under the same
        root (another session with a persistent catalog) the view's table
        property is read instead.
        """
        if spec.name in self._current or self.exists(spec):
            return self._current[spec.name]
        raise LookupError(f"{spec.name} is not published in warehouse {self.root}")

    def ensure(self, spec: TableSpec) -> None:
        """Create the table, empty, when it does not exist yet."""
        self.create_namespaces()
        if not self.exists(spec):
            empty = self.spark.createDataFrame([], spec.schema)
            self.replace(spec, empty)

    def create_tables(self, *specs: TableSpec) -> None:
        for spec in specs or (BLOCK_TABLE, DAY_TABLE):
            self.ensure(spec)

    # -- reads -------------------------------------------------------------------
    def read(self, spec: TableSpec) -> DataFrame:
        """The table's current content in this warehouse (its current backing version)."""
        return self.snapshot(spec)

    def snapshot(self, spec: TableSpec) -> DataFrame:
        """The current backing version, unaffected by later replacements."""
        return self.spark.table(self.backing(spec)).select(*spec.columns)

    def stored_rows(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """The rows stored now under the keys of ``df``, read from this version also after later changes."""
        table = self.spark.table(self.backing(spec))
        keys = df.select(*spec.key)
        if spec.partition:
            placed = self._with_partition(spec, df) if spec.key_fixes_partition else None
            table = table.where(_is_one_of(F.col(spec.partition), self._partitions_of(spec, placed, keys)))
        return table.join(keys, list(spec.key), "left_semi").select(*spec.columns)

    # -- writes ------------------------------------------------------------------
    def _new_version(self, spec: TableSpec) -> tuple[str, str]:
        """An unused backing table's name and folder."""
        db, table = spec.name.split(".")
        version = f"v{int(time.time() * 1000)}_{uuid.uuid4().hex[:8]}"
        return f"{db}.{table}__w{self.id}_{version}", f"{self.root}/{db}/{table}/{version}"

    def _key_table(self, spec: TableSpec) -> str:
        return f"{spec.name}__w{self.id}_keys"

    def _keys(self, spec: TableSpec) -> DataFrame:
        """The keys ever stored in the current content, with their partitions; made if it is missing."""
        name, buckets = self._key_table(spec), int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if not self.spark.catalog.tableExists(name):
            folder = f"{self.root}/{spec.name.replace('.', '/')}/keys_{uuid.uuid4().hex[:8]}"
            (self.spark.table(self.backing(spec)).select(*spec.key, spec.partition).repartition(buckets, *spec.key)
             .write.bucketBy(buckets, *spec.key).option("path", folder).saveAsTable(name))
        return self.spark.table(name)

    def _note_keys(self, spec: TableSpec, rows: DataFrame) -> None:
        """Add the keys of ``rows`` and their partitions to the key table, before the rows are published.

        Entries are never removed: one that is out of date costs a look into a partition, no more.
        """
        self._keys(spec)
        rows.select(*spec.key, spec.partition).repartition(*spec.key).write.insertInto(self._key_table(spec))

    def _partitions_of(self, spec: TableSpec, placed: DataFrame | None, keys: DataFrame) -> set:
        """Partitions in which ``placed`` rows lie or in which rows with one of the ``keys`` may be stored."""
        found = [] if placed is None else [placed.select(spec.partition)]
        if not spec.key_fixes_partition:
            found.append(self._keys(spec).join(keys, list(spec.key), "left_semi").select(spec.partition))
        return {r[0] for r in reduce(DataFrame.unionByName, found).distinct().collect()}

    def _with_partition(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
        if spec.partition:
            out = out.withColumn(spec.partition, spec.partition_expr(self))
        return out

    def _laid_out(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Lay rows out so files hold disjoint, sorted key ranges.

        Large tables are range-partitioned on the sort key (Spark samples the
        key to pick boundaries); small ones get one task per partition value.
        """
        if not spec.sort_by:
            return df
        order = ([spec.partition] if spec.partition else []) + list(spec.sort_by)
        if spec.range_layout or not spec.partition:
            # The key breaks ties, so one hot sort value can still be split across tasks.
            ranged = list(spec.sort_by) + [k for k in spec.key if k not in spec.sort_by]
            return df.repartitionByRange(*ranged).sortWithinPartitions(*order, *ranged[len(spec.sort_by):])
        return df.repartition(spec.partition).sortWithinPartitions(*order)

    def replace(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the whole new content of the table.

        The new version is written completely under a fresh folder first; only
        then is the view repointed, so readers never see a partial table.
        """
        self.create_namespaces()
        backing, path = self._new_version(spec)
        writer = self._laid_out(spec, self._with_partition(spec, df)).write.format("parquet").mode("error")
        if spec.partition:
            writer = writer.partitionBy(spec.partition)
        writer.option("path", path).saveAsTable(backing)
        if not spec.key_fixes_partition:  # the keys' partitions are noted anew when they are needed
            self.spark.sql(f"DROP TABLE IF EXISTS {self._key_table(spec)}")
        self._point_view(spec, backing)
        self._note_places(spec, backing, {None: path})
        return self.snapshot(spec)

    def upsert(self, spec: TableSpec, df: DataFrame, prefer: Column | None = None,
               gone: DataFrame | None = None) -> int:
        """Replace stored rows whose key is in ``df`` and add the others; returns rows staged.

        With ``prefer``, a key keeps whichever of its stored and new rows has
        the largest ``prefer`` value (for raw rows: the latest delivery), so a
        replayed or late batch never overwrites newer data. Stored rows whose
        key is in ``gone`` but not in ``df`` are removed, all other keys keep
        their rows, and an empty ``df`` changes nothing. Readers see all of
        this at once.

        The staged rows are checkpointed once, so the later steps do not recompute them.
        """
        from blockscope.operators.cleaning import pick_per_key

        self.create_namespaces()
        staged = self._with_partition(spec, df)
        if prefer is not None:
            staged = pick_per_key(staged, list(spec.key), prefer, latest=True)
        staged = staged.checkpoint(eager=True)
        n = staged.count()
        if not self.exists(spec):
            self.replace(spec, staged.select(*spec.columns))
            return n
        table = self.spark.table(self.backing(spec))
        placed, keys = staged, staged.select(*spec.key)
        if gone is not None:
            rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in spec.schema.fields if f.name not in spec.key]
            removed = self._with_partition(spec, gone.select(*spec.key, *rest))
            if spec.key_fixes_partition:
                placed = staged.unionByName(removed)
            keys = keys.unionByName(removed.select(*spec.key)).distinct().checkpoint(eager=True)
        if keys.isEmpty():
            return 0
        stored = table
        if spec.partition:
            touched = self._partitions_of(spec, placed, keys)
            if not spec.key_fixes_partition:
                self._note_keys(spec, staged)
            stored = table.where(_is_one_of(F.col(spec.partition), touched))
        before = stored.join(keys, list(spec.key), "left_semi").select(*table.columns)
        fresh = staged.select(*table.columns)
        if prefer is not None:
            fresh = pick_per_key(before.unionByName(fresh), list(spec.key), prefer, latest=True)
        merged = stored.join(keys, list(spec.key), "left_anti").unionByName(fresh.select(*table.columns))
        if spec.partition:
            self.replace_partitions(spec, merged, touched)
        else:  # such a table is small
            self.replace(spec, merged.checkpoint(eager=True).select(*spec.columns))
        return n

    def replace_partitions(self, spec: TableSpec, rows: DataFrame, values: set) -> None:
        """Make ``rows`` the whole content of the partitions named in ``values``.

        ``rows`` may read the partitions it replaces. They are written to a
        fresh folder; the next version takes these partitions from there and
        all others from where they lie.
        """
        current = self.backing(spec)
        backing, path = self._new_version(spec)
        self._laid_out(spec, rows.select(*self.spark.table(current).columns)).write.partitionBy(
            spec.partition).parquet(path)
        replaced = {NULL_PARTITION if v is None else str(v) for v in values}
        folders = {part: folder for part, folder in self._folders(self.spark.table(current)).items() if part not in replaced}
        folders |= self._folders(self.spark.read.schema(self.spark.table(current).schema).parquet(path))
        self._register(spec, backing, folders)
        self._point_view(spec, backing)
        self._note_places(spec, backing, folders or {None: path})

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Add rows to the table (creating it with these rows when absent)."""
        if not self.exists(spec):
            self.replace(spec, df)
            return
        backing = self.backing(spec)
        cols = self.spark.table(backing).columns
        rows = self._with_partition(spec, df).select(*cols)
        if spec.partition and not spec.key_fixes_partition and self.spark.catalog.tableExists(self._key_table(spec)):
            rows = rows.checkpoint(eager=True)
            self._note_keys(spec, rows)
        rows.write.insertInto(backing)
        self.spark.catalog.refreshTable(backing)
        if spec.partition:
            self._note_places(spec, backing, self._folders(self.spark.table(backing)))

    def drop(self, spec: TableSpec) -> None:
        """Unpublish the table: drop its view and the backing versions this warehouse registered.

        Backing tables are external, so their files stay where they were
        written; nothing outside the catalog is deleted.
        """
        self.spark.sql(f"DROP VIEW IF EXISTS {spec.name}")
        db, table = spec.name.split(".")
        prefix = f"{table}__w{self.id}_"
        for t in self.spark.catalog.listTables(db):
            if t.name.startswith(prefix):
                self.spark.sql(f"DROP TABLE IF EXISTS {db}.{t.name}")
        self._current.pop(spec.name, None)

    def create_like(self, spec: TableSpec, name: str) -> TableSpec:
        """An empty staging table with the target's schema, key and layout, published as ``name``."""
        staging = TableSpec(name, spec.schema, spec.key, spec.partition, spec.partition_expr, spec.sort_by,
                            spec.range_layout)
        self.replace(staging, self.spark.createDataFrame([], spec.schema))
        return staging
