"""Register warehouse tables in the Spark catalog for SQL users and dashboards."""

from collections.abc import Iterable

from meterflow.schema import COLUMN_COMMENTS
from meterflow.sources.filesystem import Folder
from meterflow.sources.table import Table

_PATH_PROPERTY = "meterflow.path"
_PREFIX_MARKER = "prefix="


class Catalog:
    """Keeps external tables such as core.fct_generation current. No data is moved or removed.

    Every layer is a database, and a prefix keeps those of several warehouses apart. `markers`
    remembers the prefixes in use, so that later runs and other applications maintain them too.
    """

    def __init__(self, markers: Folder) -> None:
        self._markers = markers

    def publish(self, tables: Iterable[Table], prefix: str) -> list[str]:
        """Register the tables that exist in storage and return their catalog names."""
        if prefix and not (prefix.isascii() and prefix.isidentifier()):
            raise ValueError(f"a database name cannot start with {prefix!r}")
        names = [
            _register_table(table, prefix) for table in tables if table.folder.exists()
        ]
        self._markers.touch(_PREFIX_MARKER + prefix)
        return names

    def refresh(self, table: Table) -> None:
        """Register or refresh the table under every published prefix."""
        for marker in self._markers.names():
            _register_table(table, marker.removeprefix(_PREFIX_MARKER))


def catalog_name(table: Table, prefix: str = "") -> str:
    """Return the qualified catalog name of a published table."""
    return f"{prefix}{table.layer}.{table.name}"


def _register_table(table: Table, prefix: str) -> str:
    spark = table.spark
    name = catalog_name(table, prefix)
    partition_cols = table.folder_columns if table.partition_by else []
    types = {column.name: column.dataType.simpleString() for column in table.schema}
    types |= {column: types.get(column, "string") for column in partition_cols}
    columns_ddl = ", ".join(
        f"{col} {dtype} COMMENT :{col}" for col, dtype in types.items()
    )
    comments = {column: COLUMN_COMMENTS.get(column, "") for column in types}
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    )

    db_params = {"path": table.path.rpartition("/")[0]}
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {prefix}{table.layer} LOCATION :path", db_params
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet {partition_clause} "
        f"LOCATION :path TBLPROPERTIES ('{_PATH_PROPERTY}' = :path)",
        {"path": table.data_path, **comments},
    )
    registered_path = (
        spark.sql(f"SHOW TBLPROPERTIES {name} ('{_PATH_PROPERTY}')").first().value
    )
    if registered_path != table.data_path:
        raise ValueError(f"{name} already names another table; choose a prefix")
    if partition_cols:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return name
