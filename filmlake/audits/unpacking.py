"""Impact analysis of repairing packed values, for teams whose tables were unpacked in literal mode."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from filmlake.operators.integrity import compare_rows
from filmlake.operators.lists import union_tagged
from filmlake.plans import main, regional
from filmlake.plans.catalogue import Source, open_catalogue

_AFFECTED_TABLES = (
    main.directs,
    main.writes,
    main.known_for,
    main.professions,
    main.roles,
    regional.regional_directors,
    regional.regional_cast,
)


def unpacking_repairs(spark: SparkSession, source: Source) -> DataFrame:
    """Compare literal and repaired unpacking, counting unchanged, removed and added rows per normalized table."""
    catalogue = replace(open_catalogue(spark, source), stored={})
    literal = replace(catalogue, literal=True)
    repaired = replace(catalogue, literal=False)
    return union_tagged(
        {
            table.name: compare_rows(table(literal), table(repaired))
            for table in _AFFECTED_TABLES
        },
        "table_name",
    )
