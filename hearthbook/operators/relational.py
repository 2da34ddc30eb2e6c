"""Reusable relational building blocks: optional filters, month pivots, top-k, ratio
rounding and ordered numbering within groups that may be very large."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.model import MONTHS_ES

#: Rows of one group that a single task may sort. Larger groups are spread over many tasks.
LARGE_GROUP = 200_000


def filter_optional(df: DataFrame, **col_to_value) -> DataFrame:
    """Apply `col == value` for each value that is not None; 0 is a real value, None means no filter."""
    for col, value in col_to_value.items():
        if value is not None:
            df = df.where(F.col(col) == F.lit(value))
    return df


def date_range_filter(df: DataFrame, date_col: str, year: int | None = None,
                      start=None, end=None) -> DataFrame:
    """Filter a date column by calendar year and/or inclusive bounds.

    A year is written as a date range, not `year(d) = y`, so that Parquet scans can prune
    row groups with min/max statistics.
    """
    c = F.col(date_col)
    if year is not None:
        df = df.where(c.between(F.make_date(F.lit(year), F.lit(1), F.lit(1)),
                                F.make_date(F.lit(year), F.lit(12), F.lit(31))))
    if start is not None:
        df = df.where(c >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(c <= F.lit(end).cast("date"))
    return df


def check_month_range(first_month: int, last_month: int) -> list[int]:
    """Months first..last, or ValueError for an empty or invalid range."""
    if not (1 <= first_month <= last_month <= 12):
        raise ValueError(f"invalid month range {first_month}..{last_month}")
    return list(range(first_month, last_month + 1))


def pivot_months(df: DataFrame, row_keys: Sequence[str], month_col: str, value: Column,
                 months: Sequence[int] = tuple(range(1, 13))) -> DataFrame:
    """Row keys by month matrix with one column per month named in Spanish, empty cells 0.

    The month values are given to `pivot`, so Spark skips the job that would discover them.
    """
    names = [MONTHS_ES[m - 1] for m in months]
    out = df.groupBy(*row_keys).pivot(month_col, list(months)).agg(F.sum(value))
    return out.select(*row_keys, *[
        F.coalesce(F.col(str(m)), F.lit(0)).cast(out.schema[str(m)].dataType).alias(n)
        for m, n in zip(months, names)
    ])


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in a total order; planned as a per-partition top-k and a merge."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", salt_buckets: int = 32, salt_key: str | None = None) -> DataFrame:
    """The first k rows of every group in a total order, numbered 1..k.

    Ranking runs in two stages: first within (group, salt), where the salt spreads a group's
    rows over `salt_buckets` tasks, keeping k rows per bucket; then within the group over at
    most salt_buckets * k survivors. A group holding most of the rows never lands in one task.
    """
    salt_src = F.col(salt_key) if salt_key else F.xxhash64(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_salt", F.pmod(salt_src, F.lit(salt_buckets)))
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def round_ratio(amount: Column, num: Column, den: Column, scale: int = 2) -> Column:
    """round(amount * num / den, scale), half away from zero, computed exactly.

    Decimal division in Spark keeps only a few digits when the operands are wide, and rounding
    that result again can be off by one unit. Here the product and quotient are worked out in
    whole units of 10^-scale with an integer quotient and remainder, which is exact. When the
    product fits in 64 bits (the usual case) that is done in long arithmetic; otherwise, and for
    a zero denominator (NULL), in decimal(38,0), which is exact but several times slower.
    amount * num, in units of 10^-scale, must fit in 38 digits and the result in 31.
    """
    unit = 10 ** scale
    a = (amount * unit).cast("decimal(38,0)")
    n = (num * unit).cast("decimal(38,0)")
    d = (den * unit).cast("decimal(38,0)")

    # Long path: the remainder is exact, and (prod - r) / d is a whole number below 2^50, which
    # the double division returns exactly. The product is NULL where it doesn't fit, and with it the result.
    # No other step has branches, so that Spark works out each repeated part once per row.
    al, nl, dl = a.try_cast("long"), n.try_cast("long"), d.try_cast("long")
    size = F.abs(al.cast("double")) * F.abs(nl.cast("double"))
    fits = (size < F.lit(4e18)) & (dl != 0) & (size < F.lit(1e15) * F.abs(dl.cast("double")))
    prod = F.when(fits, F.try_multiply(al, nl))
    rem = F.try_mod(prod, dl)
    away = (F.abs(rem.cast("double")) * 2 >= F.abs(dl.cast("double"))).cast("long")
    q_long = F.rint((prod - rem).cast("double") / F.nullif(dl, F.lit(0)).cast("double")).cast("long")
    q_long = q_long + away * (F.signum(prod) * F.signum(dl)).cast("long")
    fast = q_long.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-scale))

    def exactly(v: Column) -> Column:
        prod_d = (v["a"] * v["n"]).cast("decimal(38,0)")
        # Truncate the decimal quotient toward zero. Its last digits may be rounded, but only
        # next to a whole number, where the remainder test below still gives the right result.
        quot = F.try_divide(prod_d, v["d"])
        q = F.when(quot >= 0, F.floor(quot)).otherwise(F.ceil(quot)).cast("decimal(38,0)")
        r = prod_d - q * v["d"]
        step = F.signum(prod_d) * F.signum(v["d"])
        q = F.when((F.abs(r) * 2 >= F.abs(v["d"])) & (step != 0), q + step.cast("decimal(38,0)")).otherwise(q)
        return (q / unit).cast(f"decimal(38,{scale})")

    # As a lambda the rare path stays out of the generated code, which would else be too long for the JVM to compile.
    exact = F.transform(F.array(F.struct(a.alias("a"), n.alias("n"), d.alias("d"))), exactly)[0]
    return F.coalesce(fast.cast(f"decimal(38,{scale})"), exact)


def large_groups(df: DataFrame, group: str, limit: int = LARGE_GROUP) -> list:
    """The values of `group` with more than `limit` rows: few, as each stands for that many rows."""
    counts = df.where(F.col(group).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("_rows"))
    return [r[0] for r in counts.where(F.col("_rows") > limit).select(group).collect()]


def is_among(group: str, values: Sequence) -> Column:
    """Whether `group` is one of the values; false, not NULL, where it is NULL."""
    return F.coalesce(F.col(group).isin(list(values)), F.lit(False)) if values else F.lit(False)


def sequence_within_groups(df: DataFrame, group: str | Column, order: Sequence[str | Column],
                           carry: Sequence[str] = (), seq_col: str = "seq",
                           prev_prefix: str = "prev_", weight: str | None = None, seq_type: str = "int",
                           large: Sequence | None = None) -> DataFrame:
    """Number rows 1..n within each group in `order` and attach the previous row's `carry`
    columns, without putting a large group into one task.

    Groups that fit one task are numbered by a plain window, which shuffles each row once. A window
    sends every row of a group to one task, which fails when one group holds a large share of the
    data, so `large` groups are range partitioned instead (see `_sequence_in_parts`). Without a list
    of them, the rows of each group are counted first; give one where a cheaper table tells it.

    `group` may be a constant column to number all rows in one global order. When `carry` is
    used, `order` must be ascending column names. With `weight`, a row stands for that many
    consecutive positions and `seq_col` is the first of them. Groups of over two billion positions
    need the `seq_type` long.
    """
    df = df.withColumn("_group", F.col(group) if isinstance(group, str) else group)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if large is None:
        large = large_groups(df, "_group")
    within = Window.partitionBy("_group").orderBy(*order_cols)
    out = df.where(~is_among("_group", large)).select(
        "*", _position(within, weight).cast(seq_type).alias(seq_col), *[F.lag(c).over(within).alias(f"{prev_prefix}{c}") for c in carry])
    if large:
        out = out.unionByName(_sequence_in_parts(df.where(is_among("_group", large)), order, carry, seq_col, prev_prefix, weight, seq_type))
    return out.drop("_group")


def _position(within: Window, weight: str | None) -> Column:
    """The first position that a row takes in a window, counted from 1."""
    if weight is None:
        return F.row_number().over(within)
    return F.sum(weight).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col(weight) + F.lit(1)


def _sequence_in_parts(df: DataFrame, order: Sequence[str | Column], carry: Sequence[str], seq_col: str,
                       prev_prefix: str, weight: str | None, seq_type: str) -> DataFrame:
    """`sequence_within_groups` for groups too large for one task, given by the column `_group`.

    The rows are range partitioned on (group, order), so a group spans many partitions; each partition
    numbers its own rows, and a small per-partition summary (row count and last row of each group)
    supplies the offset and the previous row across partition boundaries. The range-partitioned
    rows are checkpointed first so that partition ids stay fixed if tasks are retried.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    staged = (df.repartitionByRange(n, F.col("_group"), *order_cols)
                .withColumn("_part", F.spark_partition_id())
                .checkpoint(eager=True))

    local_w = Window.partitionBy("_part", "_group").orderBy(*order_cols)
    local = staged.withColumn("_lseq", _position(local_w, weight))
    for c in carry:
        local = local.withColumn(f"_lprev_{c}", F.lag(c).over(local_w))

    aggs = [(F.count(F.lit(1)) if weight is None else F.sum(weight)).alias("_n")]
    if carry:
        assert all(isinstance(c, str) for c in order), "carry needs ascending column names as order"
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order])).alias("_last"))
    stats = staged.groupBy("_part", "_group").agg(*aggs)
    across = Window.partitionBy("_group").orderBy("_part")
    offsets = stats.select(
        "_part", "_group",
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        *([F.lag("_last").over(across).alias("_prev_last")] if carry else []),
    )
    # Only large groups come here, so that there are few of them in any partition.
    out = local.join(F.broadcast(offsets), ["_part", "_group"])
    out = out.withColumn(seq_col, (F.col("_lseq") + F.col("_offset")).cast(seq_type))
    for c in carry:
        out = out.withColumn(
            f"{prev_prefix}{c}",
            F.when(F.col("_lseq") == 1, F.col(f"_prev_last.{c}")).otherwise(F.col(f"_lprev_{c}")),
        )
    drop = ["_part", "_lseq", "_offset", *[f"_lprev_{c}" for c in carry]]
    if carry:
        drop.append("_prev_last")
    return out.drop(*drop)
