"""Export published metrics to PostgreSQL for dashboards.

Requires the PostgreSQL JDBC driver on the Spark classpath.
"""

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from watchtally.schemas import PUBLISHED_METRIC

METRIC_TABLE = "daily_metrics"

# Columns expected by dashboards. The first two form the table's unique key.
METRIC_COLUMNS = {
    "date": "DATE",
    "metric_name": "VARCHAR(128)",
    "metric_value": "NUMERIC(18, 6)",
    "computed_at": "TIMESTAMP",
}


def upsert_metrics(
    metrics: DataFrame,
    url: str,
    table: str = METRIC_TABLE,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Upsert metrics by date and name, creating the table if needed. No rows are deleted.

    Spark's JDBC writer cannot upsert, and task retries can insert duplicates, so rows are written
    to a new staging table and merged in a single transaction. The staging table is always dropped.
    """
    staging_table = f"watchtally_staging_{uuid.uuid4().hex}"
    statements = build_upsert_statements(staging_table, table)
    properties = dict(properties or {})
    export_df = metrics.select(PUBLISHED_METRIC.fieldNames()).toDF(*METRIC_COLUMNS)
    try:
        export_df.hint("rebalance").write.jdbc(
            url, staging_table, properties=properties
        )
        _run_transaction(metrics.sparkSession, url, properties, statements)
    finally:
        _run_transaction(
            metrics.sparkSession,
            url,
            properties,
            [f"DROP TABLE IF EXISTS {staging_table}"],
        )


def build_upsert_statements(staging_table: str, table: str) -> list[str]:
    """Build the SQL to upsert a staging table into ``table``, which may be schema-qualified."""
    if not re.fullmatch(r"[a-z_]\w*(\.[a-z_]\w*)?", table, re.ASCII | re.IGNORECASE):
        raise ValueError(f"{table!r} is not a plain table name")
    column_names = list(METRIC_COLUMNS)
    columns = ", ".join(column_names)
    key_columns = ", ".join(column_names[:2])
    column_defs = ", ".join(
        f"{name} {sql_type}" for name, sql_type in METRIC_COLUMNS.items()
    )
    set_clause = ", ".join(f"{name} = excluded.{name}" for name in column_names[2:])
    return [
        f"CREATE TABLE IF NOT EXISTS {table} ({column_defs}, UNIQUE ({key_columns}))",
        f"INSERT INTO {table} ({columns}) SELECT DISTINCT {columns} FROM {staging_table}"
        f" ON CONFLICT ({key_columns}) DO UPDATE SET {set_clause}",
    ]


def _run_transaction(
    spark: SparkSession, url: str, properties: dict[str, str], statements: Sequence[str]
) -> None:
    java = spark._jvm.java
    jdbc_properties = java.util.Properties()
    jdbc_properties.putAll(properties)
    connection = java.sql.DriverManager.getConnection(url, jdbc_properties)
    try:
        connection.setAutoCommit(False)
        for statement in statements:
            connection.createStatement().execute(statement)
        connection.commit()
    finally:
        connection.close()
