"""Credits as a bipartite graph, with ids encoded as integers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.operators.joins import distinct_partitioned_by

_ID_PREFIXES = {"nconst": "nm", "tconst": "tt"}


@dataclass(frozen=True)
class CreditNetwork:
    """The distinct links between people (``member``) and titles (``group``).

    Graph algorithms shuffle and compare each id dozens of times, which is much cheaper for integers
    than for strings. Ids are encoded by replacing their prefix with a 1, which preserves leading zeros.
    If any id has a different format or is too long for a bigint, all ids remain strings.
    """

    links: DataFrame
    packed: bool

    @classmethod
    def of(cls, credits: DataFrame) -> "CreditNetwork":
        """Build the network from the ``nconst`` and ``tconst`` pairs in ``credits``."""
        is_valid_person, is_valid_title = (
            F.col(name).rlike(rf"\A{prefix}[0-9]{{1,18}}\z")
            for name, prefix in _ID_PREFIXES.items()
        )
        packed = credits.filter(~(is_valid_person & is_valid_title)).count() == 0
        ids = (
            F.overlay(name, F.lit("1"), 1, 2).cast("bigint") if packed else name
            for name in _ID_PREFIXES
        )
        return cls(
            distinct_partitioned_by(
                credits.select(*ids).toDF("member", "group"), "group"
            ),
            packed,
        )

    @property
    def nconst(self) -> Column:
        """The original person id, decoded from the ``member`` column."""
        member = F.col("member").cast("string")
        return (
            F.overlay(member, F.lit(_ID_PREFIXES["nconst"]), 1, 1)
            if self.packed
            else member
        ).alias("nconst")
