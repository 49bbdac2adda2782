"""Publishing the feed as a typed table that is replaced as one unit.

Every publish writes a complete new snapshot folder next to the earlier
ones and only then points the table at it (a metadata-only change).  A run
that fails or stops part way leaves the table on the previous snapshot;
readers never see a partial write, and a rerun simply writes a fresh
snapshot.  Old snapshots are left for the operator's retention policy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haltline.schemas import PUBLISHED


class MissingColumnsError(ValueError):
    """The rows to publish lack some of the table's columns."""


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise MissingColumnsError("refusing to publish without columns: " + ", ".join(missing))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def snapshot_root(spark: SparkSession, table: str) -> str:
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/{table.replace('.', '/')}__snapshots"


def _has_layout(spark: SparkSession, table: str, schema: T.StructType) -> bool:
    """Whether the table is unpartitioned Parquet with exactly these columns."""
    columns = spark.catalog.listColumns(table)
    described = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {_quote(table)}").collect()}
    return (not any(c.isPartition or c.isBucket for c in columns) and described.get("Provider", "").lower() == "parquet"
            and [(c.name, c.dataType) for c in columns] == [(f.name, f.dataType.simpleString()) for f in schema.fields])


def _finish_replacement(spark: SparkSession, table: str, replaced: str) -> None:
    """After a run that stopped while it replaced a table of another layout: put that table back, or set it aside for good."""
    if spark.catalog.tableExists(replaced):
        target = f"{table}__before_{uuid.uuid4().hex[:12]}" if spark.catalog.tableExists(table) else table
        spark.sql(f"ALTER TABLE {_quote(replaced)} RENAME TO {_quote(target)}")


def publish_table(df: DataFrame, table: str = "stop_feed_published",
                  schema: T.StructType = PUBLISHED, location: str | None = None) -> str:
    """Write ``df`` as the whole content of ``table`` and return the table name.

    A catalogue can't swap two tables at once.  A run that stops just when it replaces a table of another
    layout leaves that one under the name ``<table>__replaced``, and the next run first puts it back.
    """
    spark = df.sparkSession
    replaced = f"{table}__replaced"
    _finish_replacement(spark, table, replaced)
    rows = _conform(df, schema)
    root = (location or snapshot_root(spark, table)).rstrip("/")
    path = f"{root}/snapshot={uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(path)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    name = _quote(table)
    create = f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{path}'"
    if not spark.catalog.tableExists(table):
        spark.sql(create)
    elif _has_layout(spark, table, schema):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        # A table of another layout is set aside under a new name, as its files may be its own.
        spark.sql(f"ALTER TABLE {name} RENAME TO {_quote(replaced)}")
        try:
            spark.sql(create)
        finally:
            _finish_replacement(spark, table, replaced)
    spark.catalog.refreshTable(table)
    return table
