"""Parsing and schema inference for raw CSV lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.delimited import csv_fields, unquoted
from filmlake.functions.numbers import parse_decimal, parse_integer
from filmlake.functions.text import NULL_MARKER, legal_name, null_if_in
from filmlake.sources.datasets import Dataset
from filmlake.sources.delivery import POSITION_COLUMNS, is_header

# Lineage column for parsed rows. Dataset column names cannot contain spaces, so this name cannot collide.
SOURCE_LINE = "source line"

LOADED = "loaded"
SKIPPED = "skipped"
NO_ID = "no_id"
BAD_QUOTING = "bad_quoting"
BAD_FIELD_COUNT = "bad_field_count"
BAD_NUMBER = "bad_number"
ERROR_STATUSES = (BAD_QUOTING, BAD_FIELD_COUNT, BAD_NUMBER)

_NUMBER_PARSERS = {"bigint": parse_integer, "double": parse_decimal}


def parse_lines(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse each line into the dataset's columns, plus a ``SOURCE_LINE`` struct with its ID, position and ``status``.

    Headers and empty lines are ``skipped``, and valid lines are ``loaded``. Invalid lines keep their raw
    text and get the status of the first failed check. Data columns are populated only for loaded lines.
    Empty fields become null, and whitespace is not trimmed.
    """
    field_exprs = {}
    for i, data_type in enumerate(dataset.columns.values()):
        null_markers = {
            "",
            dataset.null_marker,
            None if data_type == "string" else dataset.number_null_marker,
        } - {None}
        field_exprs[f"field_{i}"] = _parse_field(
            F.get("fields", i), *sorted(null_markers)
        )
    with_fields = lines.withColumn(
        "fields", csv_fields(F.col("line_text"))
    ).withColumns(field_exprs)

    n_fields = F.size("fields")
    n_columns = len(dataset.columns)
    status = F.when(is_header() | (F.col("line_text") == ""), SKIPPED).when(
        F.col("fields").isNull(), BAD_QUOTING
    )
    status = status.when(
        n_fields > n_columns if dataset.allow_short_lines else n_fields != n_columns,
        BAD_FIELD_COUNT,
    )
    values = dict(zip(dataset.columns, map(F.col, field_exprs), strict=True))
    for name, data_type in dataset.columns.items():
        if data_type != "string":
            expects_number = (
                F.lit(True)
                if name in dataset.required_numbers
                else values[name].isNotNull()
            )
            values[name] = _NUMBER_PARSERS[data_type](values[name])
            status = status.when(expects_number & values[name].isNull(), BAD_NUMBER)
    for name in dataset.ids:
        status = status.when(values[name].isNull(), NO_ID)

    with_status = with_fields.withColumn("status", status.otherwise(LOADED))
    rejected_text = F.when(
        ~F.col("status").isin(LOADED, SKIPPED), F.col("line_text")
    ).alias("line_text")
    output_cols = (
        F.when(F.col("status") == LOADED, value).alias(name)
        for name, value in values.items()
    )
    return with_status.select(
        F.struct("line_id", *POSITION_COLUMNS, "status", rejected_text).alias(
            SOURCE_LINE
        ),
        *output_cols,
    )


def infer_columns(lines: DataFrame) -> DataFrame:
    """Infer a sanitized column name and the narrowest compatible type for each header field of each dataset.

    The header comes from the dataset's first file. All well-formed lines with a matching field count
    are scanned, without sampling. Empty values and null markers are ignored.
    """
    headers = (
        lines.filter(is_header())
        .groupBy("dataset")
        .agg(
            F.split(F.min(F.struct("file_name", "line_text"))["line_text"], ",").alias(
                "names"
            )
        )
        .select(
            "dataset",
            F.size("names").alias("n_fields"),
            F.posexplode("names").alias("position", "name"),
        )
    )
    fields = (
        lines.filter(~is_header())
        .select(
            "dataset",
            F.explode(F.array(csv_fields(F.col("line_text")))).alias("fields"),
        )
        .select(
            "dataset",
            F.size("fields").alias("n_fields"),
            F.posexplode("fields").alias("position", "field"),
        )
    )
    value = _parse_field(F.col("field"), "", NULL_MARKER)
    # Include the field count in the grouping key so only this small aggregate is joined to the headers.
    counts = fields.groupBy("dataset", "n_fields", "position").agg(
        F.count(value).alias("n_values"),
        F.count(parse_integer(value)).alias("n_integers"),
        F.count(parse_decimal(value)).alias("n_decimals"),
    )
    n_values = F.coalesce("n_values", F.lit(0))
    data_type = (
        F.when(n_values == 0, "string")
        .when(F.col("n_integers") == n_values, "bigint")
        .when(F.col("n_decimals") == n_values, "double")
        .otherwise("string")
    )
    return headers.join(counts, ["dataset", "n_fields", "position"], "left").select(
        "dataset",
        (F.col("position") + 1).cast("bigint").alias("field_no"),
        legal_name(F.col("name")).alias("column_name"),
        data_type.alias("data_type"),
        n_values.alias("n_values"),
    )


def _parse_field(field: Column, *null_markers: str) -> Column:
    return unquoted(
        null_if_in(field, *null_markers, *(f'"{marker}"' for marker in null_markers))
    )
