"""Where stored tables live: a processed and a presentation layer under one root.

Tables are Parquet folders addressed by path, so any session (or a new
cluster) can read them without a shared metastore; :meth:`Lake.register`
exposes them as temp views for SQL. Race-keyed tables are partitioned on a
``race_bucket`` column (``race_id DIV bucket_width``) instead of one folder per
race; width 1 is a folder per race. :func:`race_width` chooses the width for an
archive, so that the number of folders doesn't grow with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paddock.operators.upsert import bucket_column, path_exists, read_stored, write_partitions

RACE_BUCKET = "race_bucket"
DEFAULT_BUCKET_WIDTH = 100
# Race buckets of a large table; files and folders cost time to write, commit and list, whatever they hold.
MOST_BUCKETS = 100


def race_width(races: DataFrame, least: int = DEFAULT_BUCKET_WIDTH) -> int:
    """Races per bucket: ``least``, or as many more as keep a table of these races within ``MOST_BUCKETS`` buckets.

    A stored table keeps the width that it was created with.
    """
    return max(least, -(-races.count() // MOST_BUCKETS))


@dataclass(frozen=True)
class Lake:
    root: str
    bucket_width: int = DEFAULT_BUCKET_WIDTH

    @property
    def processed(self) -> str:
        return f"{self.root}/processed"

    @property
    def presentation(self) -> str:
        return f"{self.root}/presentation"

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def bucket(self, race_col: str = "race_id"):
        return bucket_column(race_col, self.bucket_width)

    def exists(self, spark: SparkSession, layer: str, table: str) -> bool:
        return path_exists(spark, self.path(layer, table))

    def read(self, spark: SparkSession, layer: str, table: str, columns=None, schema=None) -> DataFrame:
        """Read a stored table by path, restoring the declared column order.

        With ``schema``, a partitioned table that holds no rows, and so no file, reads as empty.
        """
        path = self.path(layer, table)
        if columns is None:
            return spark.read.parquet(path).drop(RACE_BUCKET)
        return read_stored(spark, path, columns, schema)

    def store(self, df: DataFrame, layer: str, table: str, partition: str = RACE_BUCKET) -> DataFrame:
        """Write a new partitioned table, by race bucket unless told otherwise, and read it back."""
        rows = df.withColumn(RACE_BUCKET, self.bucket()) if partition == RACE_BUCKET else df
        write_partitions(rows, self.path(layer, table), partition, mode="errorifexists")
        return self.read(df.sparkSession, layer, table, df.columns, rows.schema)

    def publish(self, spark: SparkSession, layer: str, tables, database: str) -> None:
        """Name stored tables in the catalog, so that every session reads them as ``database.table``."""
        for t in tables:
            self.name_table(spark, layer, t, spark.read.parquet(self.path(layer, t)).schema, database=database)

    def name_table(
        self, spark: SparkSession, layer: str, table: str, schema: T.StructType, folder: str | None = None, database: str | None = None
    ) -> None:
        """Name one stored table ``<layer>.<table>``, or in another database; it may hold no rows yet.

        A name that stood for another folder is moved to this one; the files of
        that folder stay. A table that keeps its files in the catalog's own
        folder would lose them, so its name is refused.
        """
        database, path = database or layer, self.path(layer, folder or table)
        name = f"{database}.{table}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} holds its own files; choose another database")
            spark.sql(f"DROP TABLE {name}")
        partition = next((p for p in (RACE_BUCKET, *schema.fieldNames()) if _is_partition(spark, path, p)), None)
        columns = [f for f in schema if f.name != partition]
        if partition:
            columns.append(schema[partition] if partition in schema.fieldNames() else T.StructField(partition, T.LongType()))
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet {f'PARTITIONED BY (`{partition}`)' if partition else ''} LOCATION '{path}'")
        if partition:
            spark.catalog.recoverPartitions(name)

    def register(self, spark: SparkSession, layer: str, tables) -> None:
        """Name stored tables as temp views, e.g. for ``spark.sql``."""
        for t in tables:
            self.read(spark, layer, t).createOrReplaceTempView(t)


def _is_partition(spark: SparkSession, path: str, column: str) -> bool:
    """Whether the table at ``path`` has a folder for each value of ``column``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{column}=*")
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder)
    return bool(found)


def replace_table(df: DataFrame, path: str, partition: str | None = None) -> None:
    """Replace a whole table; with ``partition``, one folder per value (NULL its own)."""
    writer = df.write.mode("overwrite")
    if partition:
        writer = df.hint("rebalance", partition).write.mode("overwrite").partitionBy(partition)
    writer.parquet(path)


def append_rows(df: DataFrame, path: str, partition: str | None = None) -> None:
    writer = df.write.mode("append")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)


def create_table_as(df: DataFrame, path: str) -> None:
    """Store a query as a new table; fails if one already exists there."""
    df.write.mode("errorifexists").parquet(path)


def create_typed_table(spark: SparkSession, path: str, schema, partition: str | None = None) -> None:
    """Create an empty table with a declared schema unless one exists."""
    if path_exists(spark, path):
        return
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("errorifexists")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)


def count_rows(spark: SparkSession, path: str) -> int:
    """Rows stored at ``path``; 0 when the table is absent or was created empty."""
    if not path_exists(spark, path):
        return 0
    try:
        return spark.read.parquet(path).count()
    except Exception as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return 0
        raise


def row_count_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")
