"""Column helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.quoting import sql_name


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains a dot."""
    return F.col(sql_name(name))


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(quoted_col(name), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null key that distinguishes documents even with null or duplicate ids. Keys sort by id, nulls last."""
    return F.struct(
        quoted_col(id_col).isNull().alias("no_id"),
        quoted_col(id_col).alias("id"),
        F.xxhash64(quoted_col(text_col)).alias("version"),
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in array functions."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def pack_rows(df: DataFrame, /, **temp_cols: Column) -> DataFrame:
    """Nest each row in a ``row`` struct and add temporary columns, avoiding name collisions with the input columns."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items()),
    )


def unpack_rows(packed: DataFrame, /, **new_cols: Column) -> DataFrame:
    """Restore the rows nested by :func:`pack_rows` and add ``new_cols``, replacing any columns with the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in packed.schema["row"].dataType.names
    }
    columns.update(
        {name.lower(): value.alias(name) for name, value in new_cols.items()}
    )
    return packed.select(*columns.values())
