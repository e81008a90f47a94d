"""Register versioned tables in the Spark SQL catalog."""

from __future__ import annotations

import hashlib
import re
import threading

from skyledger.functions.sql import text_literal
from skyledger.schema import Columns, to_ddl
from skyledger.sources.versioned import Snapshot, VersionedTable

_TABLE_NAME = re.compile(r"(\w+)\.(\w+)", re.ASCII)
_FOLDER_PROPERTY = "skyledger.folder.hash"
_VERSION_PROPERTY = "skyledger.version"

# Spark's IF NOT EXISTS is not atomic, so a lock prevents check-then-create races between threads.
_catalog_lock = threading.Lock()


def split_table_name(name: str) -> tuple[str, str]:
    """Split ``namespace.table`` into its namespace and table name."""
    match = _TABLE_NAME.fullmatch(name)
    if not match:
        raise ValueError(
            f"expected a table name like weather.observations, got {name!r}"
        )
    return match[1], match[2]


def register_table(name: str, table: VersionedTable, schema: Columns) -> None:
    """Create the namespace and external table if missing, and sync partition locations to the latest snapshot.

    Each partition update is atomic for SQL readers. Retrying completes an interrupted registration.
    """
    spark = table.folder.spark
    namespace, table_name = split_table_name(name)
    quoted_name = f"`{namespace}`.`{table_name}`"
    location = table.folder.uri()
    # Store a hash because Spark redacts property values containing words such as "url", which paths often do.
    folder_hash = hashlib.sha256(location.encode()).hexdigest()
    with _catalog_lock:
        if spark.catalog.tableExists(quoted_name):
            properties = dict(spark.sql(f"SHOW TBLPROPERTIES {quoted_name}").collect())
            if properties.get(_FOLDER_PROPERTY) != folder_hash:
                raise ValueError(
                    f"{name} exists already and is not the table in {location}"
                )
            registered_version = int(properties[_VERSION_PROPERTY])
        else:
            table.folder.create()
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
            spark.sql(
                f"""
                CREATE TABLE IF NOT EXISTS {quoted_name} ({to_ddl(schema)}, period string)
                USING parquet PARTITIONED BY (period) LOCATION {text_literal(location)}
                TBLPROPERTIES ('{_FOLDER_PROPERTY}' = '{folder_hash}', '{_VERSION_PROPERTY}' = '0')"""
            )
            registered_version = 0
        while (snapshot := table.snapshot()).version > registered_version:
            _update_partition_locations(
                quoted_name, table, snapshot, snapshot.periods_since(registered_version)
            )
            registered_version = snapshot.version


def _update_partition_locations(
    quoted_name: str, table: VersionedTable, snapshot: Snapshot, periods: list[str]
) -> None:
    spark = table.folder.spark
    existing_periods = {
        row.partition.removeprefix("period=")
        for row in spark.sql(f"SHOW PARTITIONS {quoted_name}").collect()
    }
    root_uri, new_partitions = table.folder.uri(), []
    for period in periods:
        partition_spec = f"PARTITION (period = '{period}')"
        relative_path = table.partition_folder(snapshot, period).path.removeprefix(
            table.folder.path
        )
        location_clause = f"LOCATION {text_literal(root_uri + relative_path)}"
        if period in existing_periods:
            spark.sql(
                f"ALTER TABLE {quoted_name} {partition_spec} SET {location_clause}"
            )
        else:
            new_partitions.append(f"{partition_spec} {location_clause}")
    if new_partitions:
        spark.sql(
            f"ALTER TABLE {quoted_name} ADD IF NOT EXISTS {' '.join(new_partitions)}"
        )
    spark.sql(
        f"ALTER TABLE {quoted_name} SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{snapshot.version}')"
    )
