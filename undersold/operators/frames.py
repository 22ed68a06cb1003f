"""DataFrame helpers for column handling, partitioning and selecting the latest row per key."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, max_by, struct


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def require_columns(rows: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``rows``."""
    present = set(rows.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"Missing from the {table_name}: {', '.join(missing)}")


def select_namespace(
    rows: DataFrame, prefix: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then those starting with ``prefix``, with the prefix removed."""
    prefixed = [
        name for name in rows.columns if name.startswith(prefix) and name not in keep
    ]
    stripped = disambiguate_names(
        [name.removeprefix(prefix) for name in prefixed], taken=keep
    )
    return rows.select(
        *keep, *(named(old).alias(new) for old, new in zip(prefixed, stripped))
    )


def disambiguate_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Add numeric suffixes to names that collide under Spark's case-insensitive resolution."""
    used = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names


def collect_distinct_names(names_df: DataFrame) -> list[str]:
    """Collect the sorted distinct values of a single-column DataFrame, for use as column names."""
    return sorted(name for (name,) in names_df.distinct().collect())


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` value for each key.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before
    the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def with_costly_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column whose expression is evaluated only once per row.

    Spark inlines an ordinary column's expression into every downstream filter that references it.
    A generator, here a single-element explode, acts as an optimiser barrier.
    """
    return rows.withColumn(name, explode(array(value)))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition to use all cores for expensive per-row work, if there are too few partitions."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= parallelism
        else rows.repartition(parallelism)
    )
