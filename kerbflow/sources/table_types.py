"""Store each table's schema alongside its data and enforce it on every write.

The schema is stored in `_common_metadata`, the metadata-only Parquet file where Spark, Arrow and
other readers look for a dataset's schema. This gives even an empty table a schema.
"""

import json
import uuid
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from kerbflow.sources import storage

DEFINITION_FILE = "_common_metadata"

_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
_LAYOUT_KEY = b"kerbflow.layout"
# Maps each target type to the narrower types that can be widened to it losslessly.
_WIDENING_SOURCE_TYPES = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "float"),
}


class SchemaClash(ValueError):
    """Raised before writing when a DataFrame or definition does not match the stored table."""


class TableDefinition(NamedTuple):
    """A table's schema, table type and the timestamp column used for date partitioning."""

    schema: StructType
    kind: str
    dated_by: str | None

    @classmethod
    def stored_in(cls, spark: SparkSession, path: str) -> "TableDefinition | None":
        """Read the table definition stored at `path`, or return None if there is none."""
        file = f"{path}/{DEFINITION_FILE}"
        if not storage.exists(spark, file):
            return None
        metadata = pq.read_schema(
            pa.BufferReader(storage.read_file(spark, file))
        ).metadata
        schema, layout = (
            json.loads(metadata[key]) for key in (_SCHEMA_KEY, _LAYOUT_KEY)
        )
        return cls(StructType.fromJson(schema), **layout)

    def establish(self, spark: SparkSession, path: str) -> None:
        """Store this definition at `path`, or validate it against the existing one.

        The definition may omit stored columns, which are then null in the rows written with it.
        """
        stored = self.stored_in(spark, path) or self._store(spark, path)
        stored_types = _get_column_types(stored.schema)
        errors = [
            f"{name} is {data_type}, but {stored_types.get(name, 'absent')} in the table"
            for name, data_type in _get_column_types(self.schema).items()
            if stored_types.get(name) != data_type
        ]
        if (stored.kind, stored.dated_by) != (self.kind, self.dated_by):
            errors.append(f"it is a {stored.kind} dated by {stored.dated_by}")
        raise_on_schema_errors(f"The declaration does not fit {path}", errors)

    def _store(self, spark: SparkSession, path: str) -> "TableDefinition":
        layout = json.dumps({"kind": self.kind, "dated_by": self.dated_by})
        metadata = {_SCHEMA_KEY: self.schema.json(), _LAYOUT_KEY: layout}
        footer = pa.BufferOutputStream()
        pq.write_metadata(to_arrow_schema(self.schema).with_metadata(metadata), footer)
        staging_path = f"{path}/_definition-{uuid.uuid4().hex}"
        storage.write_file(spark, staging_path, footer.getvalue().to_pybytes())
        try:
            storage.publish(spark, staging_path, f"{path}/{DEFINITION_FILE}")
        except FileExistsError:
            return self.stored_in(spark, path)
        return self


def conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select the columns of `schema` from `df` by name, allowing only numeric widening casts."""
    actual_types = _get_column_types(df.schema)
    errors = [
        f"{name} is {actual_types.get(name, 'absent')}, but {data_type} in the table"
        for name, data_type in _get_column_types(schema).items()
        if actual_types.get(name)
        not in (data_type, "void", *_WIDENING_SOURCE_TYPES.get(data_type, ()))
    ]
    raise_on_schema_errors(f"The rows do not fit {table}", errors)
    return df.to(schema)


def raise_on_schema_errors(message: str, errors: list[str]) -> None:
    """Raise a `SchemaClash` listing `errors`, if there are any."""
    if errors:
        raise SchemaClash(f"{message}: {'; '.join(errors)}.")


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
