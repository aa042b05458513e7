"""Convert tab-separated source dumps to CSV files that the loaders accept."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.delimited import tabs_to_csv
from filmlake.jobs.parallel import run_concurrently
from filmlake.sources.datasets import Dataset
from filmlake.sources.delivery import (
    Delivery,
    DeliverySource,
    is_header,
    new_edition,
    open_delivery,
    row_number_in_partition,
)
from filmlake.storage.files import Folder
from filmlake.storage.scratch import new_run_id, shared_folder


def convert_dumps_to_csv(
    spark: SparkSession, source: DeliverySource, output: str | None = None
) -> DataFrame:
    """Losslessly convert each TSV dataset, declared or not, to CSV in its own folder.

    ``output`` can be passed to the loaders as a delivery and defaults to a new folder under the shared
    working folder. A rerun replaces all previous files only after the new ones are fully written.
    A source folder with no dumps raises an error. Returns every non-empty line with its field
    count and CSV text.
    """
    dumps = open_delivery(spark, source, "tsv")
    converted_df = _tsv_to_csv(dumps.lines())
    if datasets := dumps.datasets():
        write_as_csv(dumps, datasets, output)
    return converted_df


def write_as_csv(
    dumps: Delivery, datasets: Sequence[Dataset], output: str | None
) -> Delivery:
    """Write the given datasets as CSV to a new edition of ``output`` and return it as a delivery."""
    spark = dumps.spark
    line_ending = dumps.line_ending or "\n"
    folder = (
        Folder(spark, output)
        if output
        else shared_folder(spark) / f"converted_{new_run_id()}"
    )
    converted_dfs = {dataset: _tsv_to_csv(dumps.lines(dataset)) for dataset in datasets}
    with new_edition(folder) as edition:
        run_concurrently(
            spark,
            (
                partial(_write, *item, edition, line_ending)
                for item in converted_dfs.items()
            ),
        )
    return Delivery(spark, folder.path, line_ending=line_ending)


def _tsv_to_csv(lines: DataFrame) -> DataFrame:
    text = F.col("line_text")
    n_fields = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\t"))) + 1
    new_columns = {"n_fields": n_fields.cast("bigint"), "csv_line": tabs_to_csv(text)}
    return lines.filter(text != "").withColumns(new_columns).drop("line_text")


def _write(
    dataset: Dataset, lines: DataFrame, edition: Folder, line_ending: str
) -> None:
    """Write one CSV file per partition, prepending the header within each task to avoid a shuffle."""
    header_row = lines.filter(is_header()).first()
    header = F.when(
        row_number_in_partition() == 1,
        header_row.csv_line if header_row else ",".join(dataset.columns) or "no_header",
    )
    text_df = lines.select(
        F.concat_ws(line_ending, header, F.when(~is_header(), F.col("csv_line"))).alias(
            "text"
        )
    )
    text_df.filter(F.col("text") != "").write.text(
        (edition / dataset.table_name).path, lineSep=line_ending
    )
