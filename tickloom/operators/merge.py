"""Upserts implemented as joins."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

ReplaceRule = Callable[[Column, Column], Column]


def upsert_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    preserved_columns: Collection[str] = (),
) -> DataFrame:
    """Return `target` with `source` upserted: rows with new keys are inserted and matching rows are updated.

    Both sides must have the same columns and one row per key. An update overwrites every value, even with null,
    except in `preserved_columns`.
    """
    old, new = col("_old"), col("_new")
    updated_row = new
    for name in set(preserved_columns) & set(target.columns) - set(keys):
        updated_row = updated_row.withField(name, old[name])
    merged_row = (
        when(old.isNull(), new).when(new.isNotNull(), updated_row).otherwise(old)
    )
    joined_df = _join_new_and_old(source, target, keys, "full_outer")
    return (
        joined_df.select(*keys, merged_row.alias("_merged"))
        .select(*keys, "_merged.*")
        .select(*target.columns)
    )


def filter_upsert_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    should_replace: ReplaceRule,
) -> DataFrame:
    """Return the `source` rows that have a new key or satisfy `should_replace(new, old)`, which takes two structs."""
    value_columns = [name for name in target.columns if name not in keys]
    # Build the structs after the join so that column pruning reads and shuffles only the target columns the rule uses.
    old = struct(*(col(f"_old_{name}").alias(name) for name in value_columns))
    renamed_target = target.withColumnsRenamed(
        {name: f"_old_{name}" for name in value_columns}
    ).withColumn("_found", lit(True))
    joined_df = source.join(renamed_target, list(keys), "left")
    return joined_df.filter(
        col("_found").isNull() | should_replace(struct(*value_columns), old)
    ).select(*target.columns)


def _join_new_and_old(
    source: DataFrame, target: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    values = struct(*(name for name in target.columns if name not in keys))
    return source.select(*keys, values.alias("_new")).join(
        target.select(*keys, values.alias("_old")), list(keys), how
    )
