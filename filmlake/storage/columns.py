"""Helpers for declaring and applying schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from filmlake.functions.quoting import sql_name

Columns = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""


def to_schema_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for readers and ``CREATE TABLE``."""
    return ", ".join(f"{sql_name(name)} {dtype}" for name, dtype in columns.items())


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select only the declared columns, in order, and cast them to their declared types."""
    if df.dtypes == list(columns.items()):
        return df
    return df.selectExpr(
        *(
            f"CAST({sql_name(name)} AS {dtype}) AS {sql_name(name)}"
            for name, dtype in columns.items()
        )
    )


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame with the declared schema. ``limit(0)`` tells the optimizer that it is empty."""
    return spark.createDataFrame([], to_schema_ddl(columns)).limit(0)
