"""Route each row of a DataFrame to one of several target tables.

Filtering per table would recompute the whole input for each one. Instead, a single write stages
the rows partitioned by target, and the staged partitions are then moved into each table.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import format_string, lit, raise_error, when

from kerbflow.functions.clock import service_date
from kerbflow.schemas import TEXT, columns
from kerbflow.session import run_concurrently
from kerbflow.sources import storage
from kerbflow.sources.open_files import file_per_folder
from kerbflow.sources.table_types import conform_to_schema, raise_on_schema_errors
from kerbflow.sources.tables import Days, LoadTable, resolve_load_id

_TARGET_COLUMN = "kerbflow_target"


def append_routed(
    rows: DataFrame,
    route: Column,
    tables: Mapping[object, LoadTable],
    load_id: str | None = None,
    days: Days = None,
) -> str:
    """Append each row to the table that its `route` value maps to, and return the load ID.

    The tables must share a schema and file system. Each is written as by `LoadTable.append`, so
    rerunning a load also clears its previous rows from tables that now receive none.
    An unmapped route fails the job before any table's data changes.
    """
    load_id, targets = resolve_load_id(load_id), list(tables.values())
    first_table, spark = targets[0], rows.sparkSession
    mismatched_paths = [
        table.path
        for table in targets
        if replace(table, path=first_table.path) != first_table
    ]
    raise_on_schema_errors(
        f"These tables are unlike {first_table.path}", mismatched_paths
    )

    target_expr = raise_error(format_string("No table for the route %s", route)).cast(
        TEXT
    )
    for index, route_value in enumerate(tables):
        target_expr = when(route.eqNullSafe(route_value), str(index)).otherwise(
            target_expr
        )
    partition_exprs = {_TARGET_COLUMN: target_expr, "load_id": lit(load_id)}
    if first_table.dated_by in rows.columns:
        partition_exprs["service_date"] = service_date(first_table.dated_by)
    partition_schema = columns(
        columns(**{_TARGET_COLUMN: TEXT}), first_table.partitioning
    )
    conformed_df = conform_to_schema(
        rows.withColumns(partition_exprs),
        columns(first_table.schema, partition_schema),
        first_table.path,
    )

    for table in targets:
        table.require_folders()
        table.create()
    with storage.staging_folder(spark, first_table.path) as staging:

        def commit_staged(index: int, table: LoadTable) -> None:
            table.adopt(
                replace(table, path=f"{staging}/rows/{_TARGET_COLUMN}={index}"),
                load_id,
                days,
            )

        with file_per_folder(spark):
            conformed_df.write.partitionBy(*partition_schema.names).parquet(
                f"{staging}/rows"
            )
        run_concurrently(
            spark, *(partial(commit_staged, *args) for args in enumerate(targets))
        )
    return load_id
