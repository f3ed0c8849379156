"""Table storage for the warehouse layers: Parquet files registered in the
Spark catalog.

* A table's name is a view over its current version. **Replace** writes the new
  contents to a fresh folder, registers them in full, and then points the view
  at them in one catalog operation. A job stopped at any point leaves the
  previous version in place and readable, and a DataFrame read earlier keeps
  the version it was read from.
* **Replace partitions** writes only the partitions a change touches to a fresh
  folder. A new version lists these and all untouched partitions, which keep
  their files, and the view switches to it in the same one step.

Every store has databases of its own, so two warehouses in one catalog never
see each other's tables. Nothing is ever deleted: replaced versions keep their
files, which a retention job of the operator's choosing can remove.

Tables are external Parquet tables with an explicit schema, so partition
values read back as text exactly as written (`01` stays `01`), and an empty
table still has its schema. Partitioned writes ask adaptive execution to
rebalance by the partition columns: few files per partition, while a hot
partition (one state holding a large share of rows) is still split across
tasks. Aggregates with few rows in many partitions are dealt to a fixed number
of tasks instead, as one task would create all their folders one by one.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from types import MappingProxyType
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Layers; each is a database of its own per store.
BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, from `spark.checkpoint.dir`.

    When the session names none (a local session), one is chosen under the
    session's warehouse folder and registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    chosen = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_staffwell"
    spark.sparkContext.setCheckpointDir(chosen + "/checkpoints")
    spark.conf.set("spark.checkpoint.dir", chosen + "/checkpoints")
    return chosen + "/checkpoints"


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared working folder for one run's tables."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/staffwell-{purpose}-{stamp}-{uuid.uuid4().hex[:8]}"


# Rows take about ten times as much memory as in the shuffle, so this much of it can be sorted without spilling.
SHUFFLED_PER_TASK = "16m"


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Let adaptive execution give each task `SHUFFLED_PER_TASK` of shuffled rows, however many rows there are."""
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, SHUFFLED_PER_TASK)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def checkpointed(df: DataFrame, deal_by: Sequence[str] = ()) -> DataFrame:
    """`df` written to the shared folder as Parquet and read from there (survives executor loss).

    With `deal_by`, rows are first dealt to all tasks by these columns: for rows that come
    from few large files and are read several times.
    """
    path = new_run_folder(df.sparkSession, "step")
    (_rebalanced(df, deal_by) if deal_by else df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _bare(path: str) -> str:
    """A path without its scheme, for comparing catalog locations with roots."""
    return path.rstrip("/").split(":", 1)[-1] if ":" in path.split("/", 1)[0] else path.rstrip("/")


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _values(partition: str) -> tuple[str | None, ...]:
    """The values in a partition's name, such as `State=TX/Year_Month=2024-01`."""
    found = [unquote(part.split("=", 1)[1]) for part in partition.split("/")]
    return tuple(None if v == NULL_PARTITION else v for v in found)


def _spec(partition: str) -> str:
    names = [unquote(part.split("=", 1)[0]) for part in partition.split("/")]
    return ", ".join(f"`{n}` = {'NULL' if v is None else _sql_text(v)}" for n, v in zip(names, _values(partition)))


# Stands for the quotes and comma between two texts of a JSON array; JSON escapes it wherever a text holds it.
BETWEEN_TEXTS = "\x01"


def _rebalanced(df: DataFrame, partition_by: Sequence[str], derived: Mapping[str, Column] = MappingProxyType({})) -> DataFrame:
    """`df` dealt by the partition columns; texts travel as one JSON array per row, which takes far less room in the shuffle.

    The `derived` columns follow from others: they are left behind and computed again afterwards.
    """
    texts = [f.name for f in df.schema.fields if f.dataType == StringType() and f.name not in partition_by]
    others = [f"`{c}`" for c in df.columns if c not in texts and c not in derived]
    array = F.replace(F.to_json(F.array(*[f"`{c}`" for c in texts])), F.lit('","'), F.lit(BETWEEN_TEXTS))
    packed = df.select(*others, array.alias("_texts")).hint("rebalance", *partition_by)
    rows = packed.withColumn("_texts", F.from_json(F.replace("_texts", F.lit(BETWEEN_TEXTS), F.lit('","')), "array<string>"))
    value = lambda c: F.col("_texts")[texts.index(c)] if c in texts else derived[c] if c in derived else F.col(f"`{c}`")
    return rows.select(*[value(c).alias(c) for c in df.columns])


class MissingTable(RuntimeError):
    """A table was written to the store before, but the catalog does not know it."""


@dataclass
class TableStore:
    """Warehouse tables under one root folder, registered in the catalog.

    The databases are `<name>_bronze`, `<name>_silver` and `<name>_gold`. Without
    a `name`, one is derived from the root folder.
    """

    spark: SparkSession
    root: str
    name: str = ""
    version: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")
        if not self.name:
            self.name = "staffwell_" + hashlib.sha256(_bare(self.root).encode()).hexdigest()[:12]

    def ensure_database(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.name}_{layer}`")

    def qualified(self, layer: str, table: str) -> str:
        return f"`{self.name}_{layer}`.`{table}`"

    def _mark(self, table: str):
        """The file system and path of the folder that says the table was once registered."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}/_registered")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def exists(self, layer: str, table: str) -> bool:
        """True when the catalog has the table.

        Raises `MissingTable` when it has not although the store holds the table's
        data, as after a restart with a catalog that is not persistent: going on as
        if this were the first run would replace that data.
        """
        if self.spark.catalog.tableExists(self.qualified(layer, table)):
            return True
        files, path = self._mark(table)
        if files.exists(path):
            raise MissingTable(f"{self.root}/{table} holds data, but the catalog has no table {self.qualified(layer, table)}")
        return False

    def _create(self, layer: str, table: str, schema: StructType, path: str, partition_by: Sequence[str]) -> None:
        """Register `path` as a new external Parquet table with all its partitions."""
        self.ensure_database(layer)
        parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
        name = self.qualified(layer, table)
        self.spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet{parts} LOCATION {_sql_text(path)}")
        if partition_by:
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")

    def _properties(self, layer: str, table: str) -> dict[str, str]:
        """What is noted with a table's current version."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(layer, table)}").collect())

    def _partitions(self, layer: str, version: str) -> list[str]:
        return [r[0] for r in self.spark.sql(f"SHOW PARTITIONS {self.qualified(layer, version)}").collect()]

    def _folders(self, layer: str, table: str) -> dict[str, str]:
        """For each partition of the current version the folder of the write that it comes from."""
        noted = self._properties(layer, table)
        if noted["folders"]:
            return dict(self.spark.read.parquet(noted["folders"]).collect())
        return {p: noted["written_to"] for p in self._partitions(layer, noted["version_table"])}

    def _write(self, df: DataFrame, path: str, partition_by: Sequence[str], few_rows: bool, derived: Mapping[str, Column]) -> None:
        if partition_by and few_rows:
            df = df.repartition(int(self.spark.conf.get("spark.sql.shuffle.partitions")), *partition_by)
        elif partition_by:
            df = _rebalanced(df, partition_by, derived)
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        with small_tasks(df.sparkSession):
            writer.option("compression", "snappy").mode("errorifexists").parquet(path)

    def _fresh(self, table: str, kind: str) -> str:
        return f"{self.root}/{table}/{kind}-{self.version}-{uuid.uuid4().hex[:8]}"

    def replace(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: Sequence[str] = (),
        few_rows: bool = False,
        derived: Mapping[str, Column] = MappingProxyType({}),
    ) -> None:
        """Write `df` as the table's new version, then switch to it in one catalog operation.

        `derived` gives, for columns that follow from others of `df`, how to compute them.
        """
        path = self._fresh(table, "v")
        self._write(df, path, partition_by, few_rows, derived)
        version = f"{table}_v_{uuid.uuid4().hex[:12]}"
        self._create(layer, version, df.schema, path, partition_by)
        self._switch(layer, table, version, path)
        files, mark = self._mark(table)
        files.mkdirs(mark)

    def _switch(self, layer: str, table: str, version: str, written_to: str, folders: str = "") -> None:
        noted = {"version_table": version, "written_to": written_to, "folders": folders}
        properties = ", ".join(f"'{k}' = {_sql_text(v)}" for k, v in noted.items())
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(layer, table)} TBLPROPERTIES ({properties}) "
            f"AS SELECT * FROM {self.qualified(layer, version)}"
        )

    def replace_partitions(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: Sequence[str],
        replaced: Callable[[tuple[str | None, ...]], bool],
        few_rows: bool = False,
        derived: Mapping[str, Column] = MappingProxyType({}),
    ) -> None:
        """Put the partitions in `df` in the place of those whose values are `replaced`; all others keep their files.

        Partitions that `df` holds are replaced in any case. Columns that only one of the
        old and the new rows have are NULL in the others. Creates the table on first use.
        """
        if not self.exists(layer, table):
            return self.replace(df, layer, table, partition_by, few_rows, derived)
        path = self._fresh(table, "p")
        self._write(df, path, partition_by, few_rows, derived)
        known = {c.lower() for c in df.columns}
        fields = [f for f in df.schema.fields if f.name not in partition_by]
        fields += [f for f in self.read(layer, table).schema.fields if f.name.lower() not in known]
        version = f"{table}_v_{uuid.uuid4().hex[:12]}"
        self._create(layer, version, StructType([*fields, *(df.schema[p] for p in partition_by)]), path, partition_by)
        written = dict.fromkeys(self._partitions(layer, version), path)
        kept = {p: f for p, f in self._folders(layer, table).items() if p not in written and not replaced(_values(p))}
        if kept:
            added = " ".join(f"PARTITION ({_spec(p)}) LOCATION {_sql_text(f'{folder}/{p}')}" for p, folder in kept.items())
            self.spark.sql(f"ALTER TABLE {self.qualified(layer, version)} ADD {added}")
        folders = self._fresh(table, "folders")
        rows = list((kept | written).items())
        self.spark.createDataFrame(rows, "partition string, folder string").coalesce(1).write.parquet(folders)
        self._switch(layer, table, version, path, folders)

    def read(self, layer: str, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        df = self.spark.table(self.qualified(layer, table))
        return df.select(*columns) if columns else df

    def partition_counts(self, layer: str, table: str, partition_column: str | None) -> DataFrame:
        """Rows per partition value (`partition_value` NULL for unpartitioned tables)."""
        df = self.read(layer, table)
        value = F.col(partition_column).cast("string") if partition_column else F.lit(None).cast("string")
        return (
            df.groupBy(value.alias("partition_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("table_name"), "partition_value", "row_count")
        )
