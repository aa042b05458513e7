"""Key constraint validation for modeled tables, run by every job after it writes them."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.operators.integrity import total
from filmlake.operators.lists import union_all
from filmlake.plans.catalogue import Catalogue, Table

PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key"


@dataclass(frozen=True)
class _KeyConstraint:
    """A primary key constraint, or a foreign key constraint if ``parent`` is set."""

    table: Table
    columns: tuple[str, ...]
    parent: Table | None = None


def audit_tables(catalogue: Catalogue, tables: Iterable[Table]) -> DataFrame:
    """Validate the tables' declared primary and foreign keys, returning one row per constraint.

    ``n_violations`` counts duplicate rows beyond the first per key, or orphan rows with no match in ``parent``.
    ``n_rows`` and ``n_keys`` are set only for primary keys. Keys with the same data types share one shuffle;
    a key that includes its table's bucketing column needs no shuffle.
    """
    batches = defaultdict(list)
    for table in tables:
        constraints = [_KeyConstraint(table, table.key)] if table.key else []
        constraints += [
            _KeyConstraint(table, (column,), parent)
            for column, parent in table.foreign_keys.items()
        ]
        for constraint in constraints:
            key_types = tuple(
                table.columns[name] for name in sorted(constraint.columns)
            )
            batches[
                constraint if catalogue.n_buckets and len(key_types) > 1 else key_types
            ].append(constraint)
    checks = union_all(
        _check_constraints(catalogue, constraints) for constraints in batches.values()
    )
    return checks.withColumn("ok", F.col("n_violations") == 0)


def _check_constraints(
    catalogue: Catalogue, constraints: Sequence[_KeyConstraint]
) -> DataFrame:
    """Compute value counts for each set of key columns and evaluate all constraints from those counts."""
    parent_keys = [
        (constraint.parent, constraint.parent.key)
        for constraint in constraints
        if constraint.parent
    ]
    table_keys = list(
        dict.fromkeys([*((c.table, c.columns) for c in constraints), *parent_keys])
    )
    value_cols = [f"value_{i}" for i in range(len(constraints[0].columns))]
    aligned_dfs, unaligned_dfs = [], []
    for i, (table, columns) in enumerate(table_keys):
        df = table(catalogue).select(
            F.lit(i), *sorted(columns), F.lit(1).cast("bigint")
        )
        needs_repartition = catalogue.n_buckets and table.owner_id not in columns
        (unaligned_dfs if needs_repartition else aligned_dfs).append(
            df.toDF("place", *value_cols, "n")
        )
    if unaligned_dfs:
        # Pre-aggregate so that only the counts are shuffled to match the bucketing of the other inputs.
        value_counts = (
            union_all(unaligned_dfs)
            .groupBy("place", *value_cols)
            .agg(F.count("*").alias("n"))
        )
        aligned_dfs.append(catalogue.placed(value_counts, value_cols[0]))
    occurrences = union_all(aligned_dfs)
    count_exprs = (
        total(F.when(F.col("place") == i, F.col("n"))).alias(f"n_{i}")
        for i in range(len(table_keys))
    )
    count_cols = {table_key: F.col(f"n_{i}") for i, table_key in enumerate(table_keys)}

    def build_result(constraint: _KeyConstraint) -> Column:
        n = count_cols[constraint.table, constraint.columns]
        if constraint.parent:
            is_orphan = (
                count_cols[constraint.parent, constraint.parent.key] == 0
            ) & F.col(value_cols[0]).isNotNull()
            metrics = F.lit(None), F.lit(None), total(F.when(is_orphan, n))
        else:
            metrics = total(n), F.count_if(n > 0), total(n) - F.count_if(n > 0)
        labels = {
            "table_name": constraint.table.name,
            "claim": FOREIGN_KEY if constraint.parent else PRIMARY_KEY,
            "key_columns": ", ".join(constraint.columns),
            "parent": constraint.parent and constraint.parent.name,
        }
        return F.struct(
            *(
                F.lit(label).cast("string").alias(name)
                for name, label in labels.items()
            ),
            *(
                metric.cast("bigint").alias(name)
                for name, metric in zip(("n_rows", "n_keys", "n_violations"), metrics)
            ),
        )

    results = F.array(*map(build_result, constraints)).alias("outcomes")
    return (
        occurrences.groupBy(*value_cols)
        .agg(*count_exprs)
        .agg(results)
        .select(F.inline("outcomes"))
    )
