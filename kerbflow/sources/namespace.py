"""Register stored tables in the Spark catalog so that SQL can query them by name.

All catalog metadata is stored with the tables, so any later session can register them again from
their folders, without a running metastore.
"""

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from kerbflow.schemas import INT, TEXT, columns
from kerbflow.sources import storage
from kerbflow.sources.table_types import DEFINITION_FILE, raise_on_schema_errors
from kerbflow.sources.tables import LoadTable, Table, open_table

COLUMN_TYPES = columns(table_name=TEXT, column_name=TEXT, position=INT, data_type=TEXT)

_PATH_PROPERTY = "kerbflow.path"


class Namespace:
    """Exposes the tables directly under `root` as external tables in the SQL database `name`.

    Each table includes its partition columns, so filtering on `service_date` enables partition
    pruning.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root
        self.name = name
        self._tables: dict[str, Table] = {}

    def publish(self) -> list[str]:
        """Register every table with its completed loads and return the table names.

        Call this again to pick up writes from other jobs. No rows are read or modified.
        """
        files = storage.glob_paths(self.spark, self.root, f"*/{DEFINITION_FILE}")
        folders = sorted(file.split("/")[-2] for file in files)
        self._tables = {
            folder.removesuffix(".parquet"): open_table(
                self.spark, f"{self.root}/{folder}"
            )
            for folder in folders
        }
        # Dropping a database deletes its location, so keep that separate from the table data.
        location = storage.qualify_path(self.spark, f"{self.root}/_database")
        database = _quote_identifier(self.name)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_literal(location)}"
        )
        for name in self._tables:
            self._register(name)
        return list(self._tables)

    def load(self, name: str, df: DataFrame, load_id: str | None = None) -> str:
        """Append `df` to a table, raising `SchemaClash` if the schemas do not match."""
        table = self._tables[name]
        if not isinstance(table, LoadTable):
            raise TypeError(f"{name} is derived from other tables, and takes no loads.")
        extra_columns = [
            column for column in df.columns if column not in table.schema.names
        ]
        raise_on_schema_errors(
            f"The rows do not fit {name}",
            [f"it has no column {column}" for column in extra_columns],
        )
        load_id = table.append(df, load_id)
        self._register(name)
        return load_id

    def read(self, name: str) -> DataFrame:
        """Read a table from the catalog, dropping its partition columns."""
        return self.spark.table(self._qualified(name)).drop(
            *self._tables[name].partitioning.names
        )

    def column_types(self, table_names: Iterable[str]) -> DataFrame:
        """Return the current catalog schemas as `COLUMN_TYPES` rows. Positions are 1-based."""
        records = [
            (name, field.name, position, field.dataType.simpleString())
            for name in table_names
            for position, field in enumerate(self.read(name).schema, 1)
        ]
        arrow_table = pa.table(list(map(list, zip(*records))), names=COLUMN_TYPES.names)
        return self.spark.createDataFrame(arrow_table, COLUMN_TYPES)

    def column_fill(self, table_names: Iterable[str]) -> DataFrame:
        """Compute `row_count` and `null_count` for each table and column, in one pass per table."""

        def count_nulls(name: str) -> DataFrame:
            df, row_count = self.read(name), count("*")
            stats = (
                struct(lit(c), row_count, row_count - count(df[c])) for c in df.columns
            )
            stats_df = df.agg(array(*stats).alias("columns"))
            return stats_df.select(lit(name), inline("columns"))

        combined_df = reduce(lambda a, b: a.union(b), map(count_nulls, table_names))
        return combined_df.toDF("table_name", "column_name", "row_count", "null_count")

    def _qualified(self, name: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(name)}"

    def _register(self, name: str) -> None:
        table = self._tables[name]
        qualified_name = self._qualified(name)
        sql = self.spark.sql
        table_path = storage.qualify_path(self.spark, table.path)
        location = _quote_literal(storage.qualify_path(self.spark, table.data_folder()))
        partition_cols = ", ".join(table.partitioning.names)
        sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name}"
            f" ({columns(table.schema, table.partitioning).toDDL()}) USING parquet"
            f" {f'PARTITIONED BY ({partition_cols})' if partition_cols else ''} LOCATION {location}"
            f" TBLPROPERTIES ('{_PATH_PROPERTY}' = {_quote_literal(table_path)})"
        )
        if (
            sql(f"SHOW TBLPROPERTIES {qualified_name} ('{_PATH_PROPERTY}')")
            .collect()[0]
            .value
            != table_path
        ):
            raise ValueError(
                f"The name {qualified_name} belongs to a table other than {table_path}."
            )
        if partition_cols:
            self._list_partitions(qualified_name, table)
        else:
            sql(f"ALTER TABLE {qualified_name} SET LOCATION {location}")
        self.spark.catalog.refreshTable(qualified_name)

    def _list_partitions(self, qualified_name: str, table: Table) -> None:
        """Sync the catalog with the visible partitions. Dropped partitions keep their files."""

        def build_partition_spec(folder: str) -> str:
            pairs = (segment.split("=") for segment in folder.split("/"))
            values = ", ".join(
                f"{key} = {_quote_literal(value)}" for key, value in pairs
            )
            return f"PARTITION ({values})"

        sql = self.spark.sql
        stored = set(map(table.folder_of, table.parts()))
        registered = {
            row[0] for row in sql(f"SHOW PARTITIONS {qualified_name}").collect()
        }
        if to_drop := registered - stored:
            sql(
                f"ALTER TABLE {qualified_name} DROP {', '.join(map(build_partition_spec, to_drop))}"
            )
        if to_add := stored - registered:
            sql(
                f"ALTER TABLE {qualified_name} ADD {' '.join(map(build_partition_spec, to_add))}"
            )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
