"""Global row positions without funnelling rows through one task.

A global ``row_number()`` window puts every row in a single partition. Here
the rows are written once to the shared folder, and from there counted,
range-partitioned on the order key and sorted within partitions, so the plan
behind them runs once. Each row's index in its partition is fixed with
``monotonically_increasing_id`` (partition id in the upper bits) and written,
so every later read sees the same ids. A second, tiny aggregate counts rows
per partition; its running totals (one row per partition, so the broadcast is
bounded by the partition count) turn local indexes into global positions.

A row number ends the order key, so a heavily repeated value is spread over
several range partitions instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.joins import join_small
from fundlake.runtime import materialize

# Spark keeps a row's index within its partition in the id's lower bits, so a
# partition must stay far below 2**33 rows, whatever the shuffle setting.
_LOCAL_BITS = 33
ROWS_PER_PARTITION = 20_000_000
_MID = "_fl_mid"
_PART = "_fl_part"
_OFFSET = "_fl_offset"
_TIE = "_fl_tie"


def with_global_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    position_col: str = "_pos",
    num_partitions: int | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Add the 0-based position of each row in the order ``order_by``.

    With ``keep``, every row is still counted but only rows where ``keep``
    holds are returned; of the others only the order columns, which must then
    be names, are written.
    """
    spark = df.sparkSession
    columns = df.columns
    rows = df
    if keep is not None:
        rows = df.select(*order_by, F.when(keep, F.struct(*columns)).alias("_fl_row"))
    rows = materialize(rows.withColumn(_TIE, F.monotonically_increasing_id()))
    order = [*order_by, _TIE]
    parts = num_partitions or max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // ROWS_PER_PARTITION + 1
    )
    staged = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).drop(_TIE)
    if keep is not None:
        staged = staged.select("_fl_row")
    staged = materialize(staged.withColumn(_MID, F.monotonically_increasing_id()))
    counts = staged.groupBy(F.shiftright(F.col(_MID), _LOCAL_BITS).alias(_PART)).agg(
        F.count(F.lit(1)).alias("_fl_n")
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART, F.coalesce(F.sum("_fl_n").over(before), F.lit(0)).alias(_OFFSET)
    )
    local = F.col(_MID).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    position = (F.col(_OFFSET) + local).cast("long").alias(position_col)
    if keep is not None:
        staged = staged.where(F.col("_fl_row").isNotNull())
        columns = [F.col("_fl_row")[c].alias(c) for c in columns]
    of_partition = F.shiftright(staged[_MID], _LOCAL_BITS) == offsets[_PART]
    return staged.join(F.broadcast(offsets), of_partition).select(*columns, position)


def dense_ids(
    df: DataFrame, order_by: Sequence[Column | str], id_col: str, keep: Column | None = None
) -> DataFrame:
    """Number rows 1..n without gaps in ``order_by`` order.

    The numbering is repeatable for the same input as long as ``order_by``
    only ties on rows that are identical in every output column. ``keep``
    returns only the matching rows, numbered among all rows.
    """
    return (
        with_global_position(df, order_by, "_fl_pos", keep=keep)
        .withColumn(id_col, F.col("_fl_pos") + 1)
        .drop("_fl_pos")
    )


def percentile_ranks(
    df: DataFrame,
    key: str,
    metrics: dict[str, tuple[str, bool]],
) -> DataFrame:
    """Average-tie percentile ranks of several metrics at once.

    ``metrics`` maps an output column to ``(input column, ascending)``. A
    value's rank is the mean 1-based position of its ties divided by the
    number of non-NULL values of that metric, so ranks lie in (0, 1]; NULL
    stays NULL. With ``ascending=True`` the largest value gets the top rank
    1.0; with ``ascending=False`` the smallest value does.

    All metrics are stacked into one long table and positioned in a single
    pass; ties occupy consecutive positions, so the average position of a
    value is the midpoint of its first and last position.
    """
    stacked = None
    for name, (column, ascending) in metrics.items():
        value = F.col(column).cast("double")
        part = df.select(
            F.col(key).alias("_k"),
            F.lit(name).alias("_m"),
            (value if ascending else -value).alias("_v"),
        ).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
        stacked = part if stacked is None else stacked.unionByName(part)
    positioned = with_global_position(stacked, ["_m", "_v", "_k"])
    per_metric = positioned.groupBy("_m").agg(
        F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n")
    )
    per_value = positioned.groupBy("_m", "_v").agg(
        F.min("_pos").alias("_lo"), F.max("_pos").alias("_hi")
    )
    # per_metric holds one row per metric, a bound fixed by the caller.
    ranks = per_value.join(F.broadcast(per_metric), "_m").select(
        "_m",
        "_v",
        (((F.col("_lo") + F.col("_hi")) / 2 - F.col("_start") + 1) / F.col("_n")).alias(
            "_rank"
        ),
    )
    ranked = positioned.join(ranks, ["_m", "_v"]).groupBy("_k").agg(
        *[F.max(F.when(F.col("_m") == name, F.col("_rank"))).alias(name) for name in metrics]
    )
    return df.join(ranked.withColumnRenamed("_k", key), key, "left")


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: dict[str, float],
    group_cols: Sequence[str] = (),
    accuracy: int = 10_000,
    most_ranked: int = 100_000,
) -> DataFrame:
    """Linearly interpolated quantiles, per group, without sorting all values.

    Quantile q of n values is interpolated between the order statistics at
    0-based ranks floor((n-1)q) and ceil((n-1)q). Mergeable quantile
    sketches (rank error at most n/accuracy) bracket each target rank; one
    aggregation then counts the values below each bracket and the copies of
    each distinct value inside it. Brackets are cut down until none holds more
    than ``most_ranked`` distinct values, and only those are ranked, so no
    task's share grows with the data. Every step is a partial aggregate, so a dominant group or a
    heavily repeated value costs no more than any other.
    """
    groups = list(group_cols)
    base = df.select(*groups, F.col(value_col).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    items = list(quantiles.items())
    margin = 4.0 / accuracy
    probes = []
    for _, q in items:
        probes += [max(0.0, q - margin), min(1.0, q + margin)]
    sketch = base.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", probes, accuracy).alias("_p"),
    )
    # The sketch's rank error (n/accuracy) plus one rank of rounding is
    # covered by the 4/accuracy margin once n exceeds 2 * accuracy; smaller
    # groups are bracketed by their whole range, at most 2 * accuracy values.
    small = F.col("_n") <= 2 * accuracy
    brackets = F.array(
        *[
            F.struct(
                F.lit(name).alias("name"),
                F.lit(float(q)).alias("q"),
                F.when(small, F.col("_min")).otherwise(F.col("_p")[2 * i]).alias("lo"),
                F.when(small, F.col("_max")).otherwise(F.col("_p")[2 * i + 1]).alias("hi"),
            )
            for i, (name, q) in enumerate(items)
        ]
    )

    def flatten(frame: DataFrame) -> DataFrame:
        return frame.select(
            *groups, "_v", "_n", F.col("_b.name").alias("_name"), F.col("_b.q").alias("_q"),
            F.col("_b.lo").alias("_lo"), F.col("_b.hi").alias("_hi"),
        )

    if groups:
        # One row per group and quantile, joined on the group keys.
        # Written once: the size check and the join both read it.
        targets = materialize(sketch.select(*groups, "_n", F.explode(brackets).alias("_b")))
        joined = flatten(join_small(base, targets, groups))
    else:
        # A single sketch: its brackets arrive as one scalar subquery.
        one = sketch.select(F.struct(F.col("_n").alias("n"), brackets.alias("b"))).scalar()
        joined = flatten(base.select("_v", one["n"].alias("_n"), F.explode(one["b"]).alias("_b")))
    in_band = F.col("_v").between(F.col("_lo"), F.col("_hi"))
    keys = [*groups, "_name"]
    cells = materialize(
        joined.groupBy(*keys, "_q", "_n", F.when(in_band, F.col("_v")).alias("_bv")).agg(
            F.count(F.lit(1)).alias("_c"), F.count_if(F.col("_v") < F.col("_lo")).alias("_below")
        )
    )
    below = cells.groupBy(*keys).agg(F.sum("_below").alias("_before"))
    band = cells.where(F.col("_bv").isNotNull()).drop("_below").join(below, keys)
    while not band.groupBy(*keys).count().where(F.col("count") > most_ranked).isEmpty():
        band = materialize(_narrower(band, keys))
    w = Window.partitionBy(*keys).orderBy("_bv").rowsBetween(Window.unboundedPreceding, -1)
    ranked = band.withColumn(
        "_first_rank", F.col("_before") + F.coalesce(F.sum("_c").over(w), F.lit(0))
    ).withColumn("_last_rank", F.col("_first_rank") + F.col("_c") - 1)
    k = (F.col("_n") - 1) * F.col("_q")
    k_lo, k_hi = F.floor(k), F.ceil(k)
    picked = ranked.groupBy(*keys).agg(
        F.max(F.when((F.col("_first_rank") <= k_lo) & (k_lo <= F.col("_last_rank")), F.col("_bv"))).alias("_v_lo"),
        F.max(F.when((F.col("_first_rank") <= k_hi) & (k_hi <= F.col("_last_rank")), F.col("_bv"))).alias("_v_hi"),
        F.first(k - k_lo).alias("_frac"),
    )
    value = F.col("_v_lo") + (F.col("_v_hi") - F.col("_v_lo")) * F.col("_frac")
    return picked.groupBy(*groups).agg(
        *[F.max(F.when(F.col("_name") == name, value)).alias(name) for name in quantiles]
    )


def _narrower(band: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The part of each bracket, about a hundredth of its values, that holds the target ranks.

    ``band`` has one row per distinct value ``_bv`` with its copies ``_c`` and
    the number of values before the bracket, ``_before``.
    """
    cuts = band.groupBy(*keys).agg(F.percentile_approx("_bv", [i / 100 for i in range(1, 100)]).alias("_cuts"))
    part = F.size(F.filter("_cuts", lambda cut: cut < F.col("_bv"))).alias("_part")
    parts = band.join(cuts, list(keys)).select(*band.columns, part)
    # At most a hundred rows per bracket.
    counts = parts.groupBy(*keys, "_part", "_q", "_n", "_before").agg(F.sum("_c").alias("_held"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("_before") + F.coalesce(F.sum("_held").over(earlier), F.lit(0))
    rank = (F.col("_n") - 1) * F.col("_q")
    wanted = counts.withColumn("_first", first).where(
        (F.col("_first") <= F.ceil(rank)) & (F.col("_first") + F.col("_held") > F.floor(rank))
    )
    start = F.min("_first").over(Window.partitionBy(*keys))
    wanted = wanted.select(*keys, "_part", start.alias("_start"))
    kept = parts.join(wanted, [*keys, "_part"])
    return kept.withColumn("_before", F.col("_start")).select(*band.columns)
