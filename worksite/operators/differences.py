"""What changed between two snapshots of a table, and how to apply it.

Rows are matched by key and first compared by a digest, so only keys and
digests of all rows are shuffled; whole rows move for those that differ.
Valid dates compare as dates, named list columns as sets (null and empty
alike), everything else exactly, and null equals only null.  Keys must be
unique within a snapshot; rows with a null key cannot be matched and are
left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from worksite.functions.dates import parse_date


def _compared(df: DataFrame, keys: list[str], dates: list[str], sets: list[str]) -> dict[str, Column]:
    """Per column other than the keys, in alphabetical order, the value that is compared."""
    def value(c: str) -> Column:
        if c in dates:
            return F.coalesce(parse_date(c).cast("string"), F.col(c))
        if c in sets:
            return F.array_sort(F.array_distinct(F.coalesce(F.col(c), F.array().cast(df.schema[c].dataType))))
        return F.unix_micros(c) if isinstance(df.schema[c].dataType, TimestampType) else F.col(c)
    return {c: value(c) for c in sorted(df.columns) if c not in keys}


def differing_keys(old: DataFrame, new: DataFrame, keys: list[str], dates: list[str] = (),
                   sets: list[str] = ()) -> DataFrame:
    """keys and change (inserted, deleted or changed) of every row that is not the same in both."""
    def digests(df: DataFrame, name: str) -> DataFrame:
        values = [v.alias(c) for c, v in _compared(df, keys, dates, sets).items()]
        return df.dropna(subset=keys).select(*keys, F.sha2(F.to_json(F.struct(F.lit(1).alias("_"), *values)), 256).alias(name))
    both = digests(old, "_old").join(digests(new, "_new"), keys, "full")
    change = F.when(F.col("_old").isNull(), "inserted").when(F.col("_new").isNull(), "deleted").otherwise("changed")
    return both.filter(~F.col("_old").eqNullSafe(F.col("_new"))).select(*keys, change.alias("change"))


def describe_difference(differing: DataFrame, old: DataFrame, new: DataFrame, keys: list[str],
                        dates: list[str] = (), sets: list[str] = ()) -> DataFrame:
    """``differing`` keys with changed_columns (alphabetical, null unless
    changed) and new_values, the whole new row (null when deleted)."""
    compared = _compared(old, keys, dates, sets)
    before = (old.join(differing.filter("change = 'changed'").select(*keys), keys, "left_semi")
              .select(*keys, F.struct(*[v.alias(c) for c, v in compared.items()]).alias("_old")))
    after = (new.join(differing.filter("change != 'deleted'").select(*keys), keys, "left_semi")
             .select(*keys, F.struct(*[v.alias(c) for c, v in compared.items()]).alias("_new"),
                     F.struct(*new.columns).alias("new_values")))
    differs = F.array_compact(F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in compared]))
    return differing.join(before, keys, "left").join(after, keys, "left").select(
        *keys, "change", F.when(F.col("change") == "changed", differs).alias("changed_columns"), "new_values")


def apply_difference(old: DataFrame, difference: DataFrame, keys: list[str]) -> DataFrame:
    """``old`` brought to the state that ``difference`` describes."""
    kept = old.join(difference.select(*keys), keys, "left_anti").select(*old.columns)
    return kept.unionByName(difference.filter("change != 'deleted'").select("new_values.*"))
