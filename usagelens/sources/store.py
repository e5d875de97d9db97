"""Named summary tables: a Parquet folder store and a JDBC store.

A store maps a validated table name to storage.  ``write_replace`` drops
whatever the target held and writes the frame's rows and columns only (no
index column); ``read`` returns every row and column of a table.  A frame that
reads the target itself is refused: it would find the table already dropped.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from usagelens.config import hadoop_path, target_table_name, validate_identifier


class ParquetTableStore:
    """Tables as Parquet folders ``<root>/<name><extension>``.

    ``extension`` lets a store read tables kept as ``name.parquet``.  The
    root should be a shared folder on a cluster.
    """

    def __init__(self, spark: SparkSession, root: str, extension: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.extension = extension
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{validate_identifier(name)}{self.extension}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write_replace(self, df: DataFrame, name: str, suffix: str = "") -> str:
        """Replace table ``name`` (or ``name_suffix``) with ``df``; return the name."""
        target = target_table_name(name, suffix)
        own = self._location(self.path(target)) + "/"
        uri = self.spark._jvm.java.net.URI
        if any((self._location(uri(f)) + "/").startswith(own) for f in df.inputFiles()):
            raise ValueError(f"refusing to overwrite {target!r}: the plan reads it")
        df.write.mode("overwrite").parquet(self.path(target))
        self._written.add(target)
        return target

    def replace_by_file(self, path: str, name: str) -> str:
        """Replace table ``name`` with the rows of one Parquet file, which may be moved.

        If this store wrote the table as one file, the new one takes its place
        in a single move, and readers find either the old rows or the new.
        """
        fs, parts = hadoop_path(self.spark, f"{self.path(name)}/part-*")
        old = fs.globStatus(parts) if name in self._written else None
        if not old or len(old) != 1:
            return self.write_replace(self.spark.read.parquet(path), name)
        rename, context = (getattr(self.spark._jvm, f"org.apache.hadoop.fs.{c}") for c in ("Options$Rename", "FileContext"))
        how = self.spark.sparkContext._gateway.new_array(rename, 1)
        how[0] = rename.OVERWRITE
        files = context.getFileContext(fs.getUri(), self.spark._jsc.hadoopConfiguration())
        files.rename(hadoop_path(self.spark, path)[1], old[0].getPath(), how)
        return name

    def append(self, df: DataFrame, name: str) -> str:
        df.write.mode("append").parquet(self.path(name))
        return name

    def _location(self, path) -> str:
        return hadoop_path(self.spark, path)[1].toString()

    def same_table(self, other: "ParquetTableStore", name: str, other_name: str) -> bool:
        return isinstance(other, ParquetTableStore) and self._location(
            self.path(name)
        ) == self._location(other.path(other_name))


class JdbcTableStore:
    """Tables in a database reached through JDBC.

    Overwrite drops and recreates the table (``truncate`` is off).  String
    columns are created with ``string_type`` so databases whose default text
    type cannot be compared (such as embedded Derby) still accept filters.
    ``num_partitions`` caps concurrent write connections.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict | None = None,
        string_type: str = "VARCHAR(32672)",
        num_partitions: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.string_type = string_type
        self.num_partitions = num_partitions

    def read(self, name: str) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, validate_identifier(name), properties=self.properties
        )

    def write_replace(self, df: DataFrame, name: str, suffix: str = "") -> str:
        """Replace table ``name`` (or ``name_suffix``) with ``df``; return the name.

        A plan that reads a table of this name from any database is refused.
        """
        target = target_table_name(name, suffix)
        plan = df._jdf.queryExecution().analyzed().toString()
        if re.search(rf"JDBCRelation\({target}\)", plan, re.IGNORECASE):
            raise ValueError(f"refusing to overwrite {target!r}: the plan reads it")
        writer = df.write.mode("overwrite").option("numPartitions", self.num_partitions)
        if types := self.column_types(df):
            writer = writer.option("createTableColumnTypes", types)
        writer.jdbc(self.url, target, properties=self.properties)
        return target

    def replace_by_file(self, path: str, name: str) -> str:
        """Replace table ``name`` with the rows of one Parquet file."""
        return self.write_replace(self.spark.read.parquet(path), name)

    def column_types(self, df: DataFrame) -> str:
        """Types of the text columns, as Spark's schema parser reads them."""
        text_cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
        return ", ".join(f"`{c.replace('`', '``')}` {self.string_type}" for c in text_cols)

    def append(self, df: DataFrame, name: str) -> str:
        df.write.mode("append").jdbc(
            self.url, validate_identifier(name), properties=self.properties
        )
        return name

    def same_table(self, other, name: str, other_name: str) -> bool:
        return (
            isinstance(other, JdbcTableStore)
            and other.url == self.url
            and name.upper() == other_name.upper()
        )


# Every row and column of the stored summary: what reading it back must give.
TABLE_SCAN_SQL = "SELECT * FROM platform_stats"
