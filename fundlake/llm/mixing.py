"""Mixing sources to target weights by entropy balancing.

Document rates stay as close as possible, in relative entropy, to taking every
document once, while each source's expected words meet its target. The
solution tilts each document by ``exp(multiplier * size)``, with one multiplier
per source, up to the most copies allowed. The multipliers solve the problem's
convex dual: each Newton step sums rates and slopes over all documents on
Spark. Rates are then rounded into whole copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.runtime import materialize

WEIGHTS = (5, 2, 1)
# Sources whose words are within this share of their target are solved.
TOLERANCE = 1e-9
NEWTON_STEPS = 60
# Documents of one source whose sizes are summed in order within one task.
DOCS_PER_BIN = 20_000
# Documents over 1/2, 1/4 ... of what a source still needs are placed in so many turns before all others.
LONG_TURNS = 5
# Turns of the other documents, by how far their draw is from being taken.
LEVELS = 8


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_key(source: str) -> Column:
    """A text that is never null and sorts a null source after every name."""
    return F.when(F.col(source).isNull(), "1").otherwise(F.concat(F.lit("0"), F.col(source).cast("string")))


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Words to take from each source: (source_key, source_size, target).

    Sources in code-point order, null last, weigh ``weights`` in turn and
    divide ``share`` of all words. No target exceeds ``most`` times its
    source; what is cut is divided again among the others. Works on one row
    per source: with sources in the order in which they fill up, the words per
    weight at which all is given out is the largest of the running quotients.
    """
    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy("source_key")) - 1) % len(weights)
    totals = totals.withColumn("weight", F.get(F.array(*[F.lit(w) for w in weights]), turn))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), "source_key")
    room = F.col("source_size") * most
    full = F.coalesce(F.sum(room).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - full) / open_weight
    totals = totals.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return totals.select("source_key", "source_size", F.least(room, F.col("weight") * F.col("level")).alias("target"))


def tilt(multiplier: Column, size: Column, most: float) -> Column:
    """The rate at which a document is taken: ``exp(multiplier * size)``, at most ``most``."""
    return F.exp(F.least(multiplier * size, F.log(F.lit(float(most)))))


def solve_multipliers(sizes: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """``targets`` with the multiplier at which each source's expected words meet its target.

    The words that a source gives rise with its multiplier, so the root stays
    between two bounds, which every step draws closer. A Newton step on the
    logarithm of the words that would leave them gives way to their middle.
    Documents of equal source and size have equal rates and are summed once.
    """
    counted = materialize(sizes.where("size > 0").groupBy("source_key", "size").agg(F.count("*").alias("n")))
    shortest = counted.groupBy("source_key").agg(F.min("size").alias("shortest"))
    high = F.log(F.lit(float(most))) / F.col("shortest")
    full = F.col("target") >= F.col("source_size") * most * (1 - TOLERANCE)
    # Without words to take or to give, every document keeps its rate of 1.
    state = targets.join(shortest, "source_key", "left").withColumns(
        {
            "multiplier": F.when(full & F.col("shortest").isNotNull(), high).otherwise(0.0),
            "low": F.least(F.log(F.try_divide("target", "source_size")), F.lit(0.0)) / F.col("shortest"),
            "high": high,
            "solved": F.col("shortest").isNull() | (F.col("target") <= 0),
        }
    )
    state = materialize(state)
    rate = tilt(F.col("multiplier"), F.col("size"), most)
    words = F.col("n") * F.col("size") * rate
    for _ in range(NEWTON_STEPS):
        if state.where("NOT solved").isEmpty():
            break
        given = counted.join(state.where("NOT solved").select("source_key", "multiplier"), "source_key")
        given = given.groupBy("source_key").agg(
            F.sum(words).alias("words"), F.sum(F.when(rate < most, words * F.col("size")).otherwise(0.0)).alias("slope")
        )
        step = F.col("multiplier") + F.log(F.col("target") / F.col("words")) * F.col("words") / F.nullif("slope", F.lit(0.0))
        low = F.when(F.col("words") < F.col("target"), F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(F.col("words") > F.col("target"), F.col("multiplier")).otherwise(F.col("high"))
        inside = (step > F.col("low")) & (step < F.col("high"))
        near = F.abs(F.col("words") - F.col("target")) <= TOLERANCE * F.col("target")
        state = (
            state.join(given, "source_key", "left")
            .withColumns({"low": low, "high": high, "solved": F.col("solved") | near})
            .withColumn("step", F.when(inside, step).otherwise((F.col("low") + F.col("high")) / 2))
            .withColumn("multiplier", F.when(F.col("solved"), F.col("multiplier")).otherwise(F.col("step")))
        )
        state = materialize(state.drop("words", "slope", "step"))
    return state.select(*targets.columns, "multiplier")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    share: float = 1.5,
    most: float = 2.0,
) -> DataFrame:
    """Decide how often each document enters the mix.

    Returns ``(<id_col>, source_key, size, source_size, target, rate, copies)``,
    one row per input row. Every document is taken ``floor(rate)`` times. The
    rest of its source's target is filled by one more copy of documents drawn
    with the fraction of their rate as probability, then of others, nearer
    draws first, passing over those that no longer fit, until none fits.
    Drawn documents that need much of the rest come first, by halves of it, as
    short ones would leave them no room; so do long ones not drawn where the
    others cannot fill the rest. Each pass over the documents that still fit
    ends at one that does not, so passes are few. No document is taken more
    than ``most`` times, a whole number.

    Draws are hashes of id and text, so reruns agree, and repeated rows or
    null ids are documents like any other. Null is a source of its own; empty
    texts have size 0 and are taken once. An empty table gives no rows.
    """
    return _mix(docs, id_col, text_col, source_col, share, most).drop("draw")


def _draw(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col), F.lit("mix"))


def _mix(docs: DataFrame, id_col: str, text_col: str, source_col: str, share: float, most: float) -> DataFrame:
    """The mix with each row's draw, by which its document is found again."""
    sizes = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            source_key(source_col).alias("source_key"),
            word_count(text_col).alias("size"),
            _draw(id_col, text_col).alias("draw"),
        )
    )
    plan = solve_multipliers(sizes, source_targets(sizes, share, most), most)
    rated = sizes.join(plan, "source_key").withColumn("rate", tilt(F.col("multiplier"), F.col("size"), most))
    # A rate within rounding error of a whole number is that number.
    rated = rated.withColumn("whole", F.floor(F.col("rate") + 1e-6).cast("int"))
    rated = materialize(rated.withColumn("open", F.col("whole") < most).drop("multiplier"))
    rest = rated.groupBy("source_key").agg((F.first("target") - F.sum(F.col("whole") * F.col("size"))).alias("rest"))

    bins = sizes.count() // DOCS_PER_BIN + 1
    halvings = F.floor(F.log2(F.try_divide("rest", "size")))
    # Below 1 with the fraction of the rate as probability.
    chance = F.pmod("draw", F.lit(1 << 16)) / float(1 << 16) / F.greatest(F.col("rate") - F.col("whole"), F.lit(1e-6))
    level = F.least(F.ceil(F.log2(F.greatest(chance, F.lit(1.0)))), F.lit(LEVELS - 1))
    waiting = (
        rated.withColumn("bin", F.pmod(F.shiftright("draw", 16), F.lit(bins)))
        .join(materialize(rest), "source_key")
        .withColumns({"level": level, "long": fits() & (halvings < LONG_TURNS), "halvings": halvings})
    )
    others = F.sum(F.when(fits() & (~F.col("long") | (F.col("level") == 0)), F.col("size")).otherwise(0))
    needed = waiting.groupBy("source_key").agg((others < F.first("rest")).alias("needed"))
    first = F.col("long") & (F.col("needed") | (F.col("level") == 0))
    turn = F.when(first, F.col("halvings")).otherwise(LONG_TURNS + F.col("level")).cast("int")
    waiting = waiting.join(materialize(needed), "source_key").withColumn("turn", turn).drop("level", "long", "halvings", "needed")
    decided = []
    while True:
        filled = materialize(_fill(waiting))
        taken = filled.groupBy("source_key").agg(F.sum(F.col("extra") * F.col("size")).alias("taken"))
        filled = filled.join(materialize(taken), "source_key").withColumn("rest", F.col("rest") - F.col("taken")).drop("taken")
        again = (F.col("extra") == 0) & fits()
        decided.append(filled.where(~again))
        waiting = filled.where(again)
        if waiting.isEmpty():
            break
    copies = (F.col("whole") + F.col("extra")).alias("copies")
    columns = [F.col("id").alias(id_col), "source_key", "size", "source_size", "target", "rate", copies, "draw"]
    return reduce(DataFrame.unionByName, decided).select(*columns)


def fits() -> Column:
    """Whether a document may be taken once more and the open rest of its source can hold it."""
    return F.col("open") & (F.col("size") > 0) & (F.col("size") <= F.col("rest"))


def _fill(waiting: DataFrame) -> DataFrame:
    """Set ``extra`` to 1 for the documents, in order, up to the first that overshoots the rest of its source."""
    waiting = waiting.withColumn("filling", F.when(fits(), F.col("size")).otherwise(0))
    before = Window.partitionBy("source_key").orderBy("turn", "bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = waiting.groupBy("source_key", "turn", "bin").agg(F.sum("filling").alias("binned"))
    offsets = offsets.select("source_key", "turn", "bin", F.coalesce(F.sum("binned").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("source_key", "turn", "bin").orderBy("draw", "id", "size")
    running = F.sum("filling").over(within.rowsBetween(Window.unboundedPreceding, 0))
    placed = waiting.withColumn("running", running).join(offsets, ["source_key", "turn", "bin"])
    extra = fits() & (F.col("before") + F.col("running") <= F.col("rest"))
    return placed.withColumn("extra", extra.cast("int")).drop("filling", "running", "before")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: every row of ``docs`` repeated as often as it is taken, with all its columns."""
    mix = _mix(docs, id_col, text_col, source_col, 1.5, 2.0).where("copies > 0")
    # Rows that share id, source and text get the same number of copies.
    mix = mix.groupBy(F.col("draw").alias("taken"), "source_key").agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("row"), _draw(id_col, text_col).alias("draw"), source_key(source_col).alias("own_key"))
    taken = rows.join(mix, (F.col("draw") == F.col("taken")) & (F.col("own_key") == F.col("source_key")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
