"""Batch readers for the six input tables.

Each table is one Parquet dataset named after the table under a base path.
The schema is declared, so Spark never samples files and nested column
pruning reaches the scan (only the struct fields a query uses are read).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from haltline import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read input table ``name`` under ``base`` with its declared schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(base, name))


@dataclass(frozen=True)
class Inputs:
    """The six input DataFrames of one run."""

    positions: DataFrame
    countries: DataFrame
    providers: DataFrame
    partner_allowlists: DataFrame
    integration_providers: DataFrame
    integration_rules: DataFrame


def load_inputs(spark: SparkSession, base: str) -> Inputs:
    return Inputs(**{name: read_table(spark, base, name) for name in schemas.INPUTS})


def register_inputs(spark: SparkSession, base: str, prefix: str = "") -> Inputs:
    """Register the six inputs as temporary views so they can be queried with SQL.

    ``spark.sql(query, args=...)`` over these views keeps the result
    distributed, like any other DataFrame.
    """
    inputs = load_inputs(spark, base)
    for name in schemas.INPUTS:
        getattr(inputs, name).createOrReplaceTempView(f"{prefix}{name}")
    return inputs
