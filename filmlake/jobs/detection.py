"""Load datasets that have no declared schema by inferring one from their files."""

from collections import defaultdict
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.text import NULL_MARKER
from filmlake.jobs.ingest import load_datasets, record_skipped_files
from filmlake.operators.lists import union_all
from filmlake.sources.csv_lines import infer_columns
from filmlake.sources.datasets import Dataset
from filmlake.sources.delivery import Delivery, DeliverySource, open_delivery
from filmlake.storage.columns import create_empty_df
from filmlake.storage.namespace import Namespace, Target, open_namespace

_CONTROL_TOTAL_COLUMNS = {
    "dataset": "string",
    "field_no": "bigint",
    "column_name": "string",
    "data_type": "string",
    "n_loaded": "bigint",
    "n_rejected": "bigint",
    "n_null": "bigint",
    "total": "double",
}
# Sanitized column names never contain a space, so this name cannot collide with one.
_IS_LOADED = "is loaded"


def ingest_detected_schemas(
    spark: SparkSession, source: DeliverySource, staging: Target = None
) -> DataFrame:
    """Stage every delivered dataset with its inferred schema and return per-column control totals.

    The result has one row per header field: its stored type, the dataset's loaded and rejected line
    counts, its null count, and ``total``, the sum of its numeric values or string lengths. If a dataset has
    no header, all its lines are rejected. Files that match no dataset are recorded in ``skipped_files``.
    """
    delivery = replace(open_delivery(spark, source), skip_unrecognised=True)
    staging = open_namespace(spark, staging, "detected_staging")
    headers = detect_datasets(delivery)
    record_skipped_files(delivery, headers, staging)
    load_datasets(delivery, list(headers), staging)
    totals = [
        _compute_control_totals(staging, dataset, header)
        for dataset, header in headers.items()
        if header
    ]
    return union_all([create_empty_df(spark, _CONTROL_TOTAL_COLUMNS), *totals])


def detect_datasets(delivery: Delivery) -> dict[Dataset, list[str]]:
    """Infer each dataset's schema from all its values and map the typed dataset to its sanitized header names.

    Empty or duplicate column names are suffixed with the field number. In numeric columns, the null marker is read as null.
    """
    fields_by_dataset = defaultdict(list)
    for field in sorted(infer_columns(delivery.lines()).collect()):
        fields_by_dataset[field.dataset].append(field)

    headers = {}
    for dataset in delivery.datasets():
        columns = {}
        for field in fields_by_dataset[dataset.name]:
            name = field.column_name
            while not name or name.lower() in map(str.lower, columns):
                name += f"_{field.field_no}"
            columns[name] = field.data_type
        typed_dataset = replace(
            dataset, columns=columns, number_null_marker=NULL_MARKER
        )
        headers[typed_dataset] = [
            field.column_name for field in fields_by_dataset[dataset.name]
        ]
    return headers


def _compute_control_totals(
    staging: Namespace, dataset: Dataset, header: list[str]
) -> DataFrame:
    loaded_df = staging.read(dataset.table_name)
    is_loaded = F.col(_IS_LOADED)
    rejected_df = staging.read(f"{dataset.table_name}_rejects").select(
        F.lit(False).alias(_IS_LOADED)
    )
    lines = loaded_df.withColumn(_IS_LOADED, F.lit(True)).unionByName(
        rejected_df, allowMissingColumns=True
    )

    def build_column_totals(position: int, name: str, column_type: str) -> Column:
        addend = {
            "string": F.length(name),
            "bigint": F.col(name).cast("decimal(38,0)"),
            "double": F.col(name),
        }[column_type]
        labels = map(F.lit, (dataset.name, position + 1, header[position], column_type))
        counts = map(
            F.count_if, (is_loaded, ~is_loaded, is_loaded & F.col(name).isNull())
        )
        values = zip(
            (*labels, *counts, F.coalesce(F.sum(addend), F.lit(0))),
            _CONTROL_TOTAL_COLUMNS.items(),
            strict=True,
        )
        return F.struct(
            *(
                value.cast(data_type).alias(field)
                for value, (field, data_type) in values
            )
        )

    column_totals = F.array(
        *(
            build_column_totals(position, *column)
            for position, column in enumerate(loaded_df.dtypes)
        )
    )
    return lines.agg(column_totals.alias("columns")).select(F.inline("columns"))
