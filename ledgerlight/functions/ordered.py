"""Ordered computations that stay balanced when one group holds most rows.

A plain ``Window.partitionBy(group).orderBy(...)`` sends a whole group to one
task.  ``running_total`` range-partitions on (group, order) instead, so a hot
group spans many tasks: it sums each (group, partition) slice, turns the slice
sums into offsets with a small window, and adds them to per-slice running
sums.  The range-partitioned input is checkpointed so both passes see the
same partition ids.

``top_n_per_group`` keeps the first n rows per group in two exact stages
(salted sub-groups first), so no task sorts a whole hot group.

``one_per_key`` drops repeated rows, ``one_per_rare_key`` does so without
moving the others; ``same_keys`` joins on several ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.session import cut_lineage, shuffle_partitions


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def one_per_key(df: DataFrame, key: str, *order: Column) -> DataFrame:
    """The first row of each ``key`` in ``order``, or else any one.

    The rows are dealt out by key before they are sorted: an aggregate would first sort whole input
    files, which do not fit in memory, while the parts after the shuffle do.
    """
    first = Window.partitionBy(key).orderBy(*(order or [F.col(key)]))
    return (df.repartition(key).withColumn("_place", F.row_number().over(first))
            .where(F.col("_place") == 1).drop("_place"))


def one_per_rare_key(df: DataFrame, key: str, *order: Column, most: int = 4_000_000) -> DataFrame:
    """``one_per_key`` for tables in which few keys repeat, such as ids of records.

    Only hashes of the keys are dealt out at first, to find those that repeat.  Up to ``most`` of them go to
    every task; then only rows with such a hash are moved.  With more, all rows are.
    """
    mark = F.xxhash64(key)
    repeated = cut_lineage(df.select(mark.alias("_mark")).repartition("_mark").groupBy("_mark").count()
                           .where("count > 1").select("_mark"))
    if repeated.count() > most:
        return one_per_key(df, key, *order)
    marked, few = df.withColumn("_mark", mark), F.broadcast(repeated)
    return (marked.join(few, "_mark", "left_anti").select(*df.columns)
            .unionByName(one_per_key(marked.join(few, "_mark", "left_semi").select(*df.columns), key, *order)))


def same_keys(*pairs: tuple[str, str]) -> Column:
    """Join condition: the columns of each pair, which have the same type, are equal.

    Ids often begin alike, so sorting by them compares whole texts.  A hash of all keys comes first, which
    sorts as a number.
    """
    left, right = [F.col(a) for a, _ in pairs], [F.col(b) for _, b in pairs]
    condition = F.xxhash64(*left) == F.xxhash64(*right)
    for a, b in zip(left, right):
        condition = condition & (a == b)
    return condition


def first_match(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]], key: str,
                order: Sequence[Column]) -> DataFrame:
    """Left join on ``pairs`` (as in ``same_keys``) that keeps each left row's first match in ``order``.

    ``key`` is unique on the left.  The choice is made where the join put the rows, so they are moved once.
    """
    where = [F.col(a) for a, _ in pairs]
    matches = Window.partitionBy(F.xxhash64(*where), *where, key).orderBy(*order)
    return (left.join(right, same_keys(*pairs), "left").withColumn("_place", F.row_number().over(matches))
            .where(F.col("_place") == 1).drop("_place"))


def running_totals(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                   values: dict[str, Column | str], *, inclusive: bool = True,
                   partitions: int | None = None) -> DataFrame:
    """Add one running-sum column per entry of ``values`` (output name -> value expression).

    Each output is the sum of its value over earlier rows of the group in
    ``order`` (a total order within the group; end it with a unique key).
    With ``inclusive`` the current row is counted too.
    """
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    names = list(values)
    staged = df
    for i, name in enumerate(names):
        v = values[name]
        staged = staged.withColumn(f"_rt_v{i}", F.col(v) if isinstance(v, str) else v)
    ranged = (staged.repartitionByRange(n, *[F.col(g).asc_nulls_first() for g in group_cols], *order)
              .withColumn("_rt_part", F.spark_partition_id()))
    ranged = cut_lineage(ranged)

    slices = ranged.groupBy(*group_cols, "_rt_part").agg(
        *[F.sum(f"_rt_v{i}").alias(f"_rt_s{i}") for i in range(len(names))])
    before = Window.partitionBy(*group_cols).orderBy("_rt_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(*[F.col(g) for g in group_cols], "_rt_part",
                            *[F.sum(f"_rt_s{i}").over(before).alias(f"_rt_o{i}") for i in range(len(names))])

    r, o = ranged.alias("r"), offsets.alias("o")
    joined = r.join(o, _null_safe_on(r, o, [*group_cols, "_rt_part"])).select(
        "r.*", *[F.col(f"o._rt_o{i}").alias(f"_rt_o{i}") for i in range(len(names))])
    upper = 0 if inclusive else -1
    inner = (Window.partitionBy(*group_cols, "_rt_part").orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, upper))
    out = joined
    for i, name in enumerate(names):
        zero = F.lit(0).cast(joined.schema[f"_rt_v{i}"].dataType)
        total = F.coalesce(F.col(f"_rt_o{i}"), zero) + F.coalesce(F.sum(f"_rt_v{i}").over(inner), zero)
        out = out.withColumn(name, total)
    drop = [f"_rt_v{i}" for i in range(len(names))] + [f"_rt_o{i}" for i in range(len(names))] + ["_rt_part"]
    return out.drop(*drop)


def running_total(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], value: Column | str,
                  out_col: str, *, inclusive: bool = True, partitions: int | None = None) -> DataFrame:
    """Single-column form of ``running_totals``."""
    return running_totals(df, group_cols, order, {out_col: value}, inclusive=inclusive, partitions=partitions)


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int,
                    position_col: str, salt_key: Column, salt_buckets: int = 64) -> DataFrame:
    """First ``n`` rows per group in ``order`` (a total order), numbered 1..n in ``position_col``."""
    salted = df.withColumn("_tn_salt", F.pmod(F.xxhash64(salt_key), F.lit(salt_buckets)))
    first = Window.partitionBy(*group_cols, "_tn_salt").orderBy(*order)
    survivors = (salted.withColumn("_tn_rank", F.row_number().over(first))
                 .where(F.col("_tn_rank") <= n).drop("_tn_rank", "_tn_salt"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return survivors.withColumn(position_col, F.row_number().over(final)).where(F.col(position_col) <= n)
