"""Loads by unique key and sequential surrogate keys.

An insert-only load adds the rows whose unique key a table lacks and changes
nothing else. An update also gives existing rows their new values, under their old
ids. Either way, repeating it with the same input changes nothing. New rows get
ids that continue after the table's largest id, in the order of their unique key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.session import new_run_dir

# monotonically_increasing_id() keeps the partition index above this bit.
_PARTITION_SHIFT = 33


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the cluster's checkpoint folder and read
    it back, cutting its lineage in one job.

    Used where a result is read more than once, or appended to a table it
    was computed from; a lost executor then re-reads files instead of
    recomputing the plan.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "materialized")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_by(df: DataFrame, key: str) -> DataFrame:
    """Write ``df`` as ``materialize`` does, with all rows of one ``key`` in one bucket.

    Later groupings and joins by ``key`` read the buckets as they are, so the rows move
    between tasks once, however often they are used.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "buckets")
    table = "payledger_" + path.rsplit("-", 1)[1]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", path).saveAsTable(table, format="parquet")
    return spark.table(table)


def with_sequential_ids(
    df: DataFrame, order_cols: Sequence[str], start: int = 0, id_col: str = "id"
) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... in ``order_cols`` order.

    ``order_cols`` must be unique in ``df``. The rows are range-partitioned on
    the order and written once with their partition and their place in it, so
    ids are the same on any later read. Each partition's row count, one number
    per partition, then gives its offset.
    """
    ordered = [F.col(c).asc_nulls_first() for c in order_cols]
    part = F.spark_partition_id()
    place = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), _PARTITION_SHIFT)
    placed = materialize(
        df.repartitionByRange(*ordered).sortWithinPartitions(*ordered).withColumns({"_part": part, "_place": place})
    )
    rows = dict(placed.groupBy("_part").count().collect())
    offsets = list(accumulate((rows.get(i, 0) for i in range(max(rows, default=0))), initial=start))
    offset = F.element_at(F.array(*map(F.lit, offsets)).cast("array<long>"), F.col("_part") + 1)
    return placed.withColumn(id_col, offset + F.col("_place") + 1).drop("_part", "_place")


def max_id(existing: DataFrame, id_col: str = "id") -> int:
    """Largest id of ``existing``, 0 when empty.

    Read once as a number, so that the ids of new rows stay fixed even after
    those rows are appended to ``existing``'s storage.
    """
    return int(existing.select(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).first()[0])


@dataclass
class Inserted:
    """A table after a load, and the rows that load added."""

    table: DataFrame
    new_rows: DataFrame


# How a load brings its candidates into a table: insert_if_absent, or update_by_key
# with its last arguments given.
Merge = Callable[..., Inserted]


def insert_if_absent(
    existing: DataFrame,
    candidates: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str] | None = None,
    id_col: str | None = "id",
) -> Inserted:
    """Append the ``candidates`` whose key ``existing`` lacks.

    ``candidates`` holds one row per key and every column of the table but
    ``id_col``. New ids continue after the largest existing id, in
    ``order_cols`` order (the key by default). Keys must be non-NULL. New rows
    are written once, before they can be appended to what they are read from.
    """
    absent = candidates.join(existing.select(*key_cols), list(key_cols), "left_anti")
    if id_col is None:
        new_rows = materialize(absent)
    else:
        new_rows = with_sequential_ids(absent, order_cols or key_cols, max_id(existing, id_col), id_col)
    new_rows = new_rows.select(*existing.columns)
    return Inserted(existing.unionByName(new_rows), new_rows)


def update_by_key(
    existing: DataFrame,
    candidates: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str] | None = None,
    id_col: str | None = "id",
    last_id: int = 0,
    drop_missing: bool = False,
) -> Inserted:
    """``existing`` brought up to date with ``candidates``, and the rows this adds.

    Arguments are those of ``insert_if_absent``. Rows whose key is among the candidates
    keep their id and take the other values; the rest stay, or go with
    ``drop_missing``. New ids continue after ``last_id``, the largest that the table has
    ever had, so that no id is used for two rows.
    """
    keys = list(key_cols)
    old = existing.select(*keys, F.struct(F.lit(True).alias("_found"), *[c for c in existing.columns if c not in keys]).alias("_old"))
    values = [c for c in existing.columns if c not in keys and c != id_col]
    new = candidates.select(*keys, F.struct(F.lit(True).alias("_found"), *values).alias("_new"))
    both = old.join(new, keys, "right" if drop_missing else "full")
    if id_col is not None:
        both = materialize(both)  # the new rows are numbered apart

    def value(c: str) -> Column:
        return F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col("_old")[c]).alias(c)

    columns = [value(c) if c in values else F.col("_old")[c].alias(c) if c == id_col else F.col(c) for c in existing.columns]
    absent = both.where("_old IS NULL").select(*keys, "_new.*").drop("_found")
    if id_col is None:
        return Inserted(both.select(*columns), absent.select(*existing.columns))
    new_rows = with_sequential_ids(absent, order_cols or keys, last_id, id_col).select(*existing.columns)
    return Inserted(both.where("_old IS NOT NULL").select(*columns).unionByName(new_rows), new_rows)
