"""Mix the sources of a corpus to target shares of its words.

Entropy balancing keeps the rates at which documents are taken as close to one
as it can, in relative entropy, while each source's words meet its target.  The
solution tilts the rate of a document of size x to ``min(3, exp(t * x))`` with
one ``t`` for each source, which Newton steps on the convex dual find.  Rates
then become whole copies.  Everything is DataFrame work: the steps read only a
table of sizes per source, never the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.llm.tables import free_name, stored

#: Most times that a document, and so a source, is taken.
MOST_COPIES = 3
#: Copies are dealt within this many groups of equal documents of a source.
SPREAD = 4096
_EXACT = "decimal(38, 12)"


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the control characters 9 to 13.

    Every space becomes the pair tab and newline, which no longer occur otherwise;
    taking out newline and tab between neighbours leaves one pair for each gap.  With
    a space at both ends, a text has one gap more than words.  Replacing fixed
    strings takes half the time of matching a pattern.
    """
    gaps = F.coalesce(text, F.lit(""))
    for white in "\t\n\x0b\x0c\r":
        gaps = F.replace(gaps, F.lit(white), F.lit(" "))
    gaps = F.replace(F.concat(F.lit(" "), gaps, F.lit(" ")), F.lit(" "), F.lit("\t\n"))
    gaps = F.replace(gaps, F.lit("\n\t"), F.lit(""))
    without = F.replace(gaps, F.lit("\n"), F.lit(""))
    return (F.octet_length(gaps) - F.octet_length(without) - 1).cast("bigint")


def source_targets(totals: DataFrame, weights: Sequence[int] = (5, 2, 1)) -> DataFrame:
    """``(source, source_size, shortest, target)`` from ``(source, source_size, ...)``.

    Sources in code-point order, null last, take the weights in turn.  A target
    stops at three times its source's size; what exceeds that goes to the others
    by weight.  The sources that stop are those with the smallest ratio of limit
    to weight.  Stopping sources in that order raises the level of the rest until
    it is right, and stopping more lowers it, so it is the largest on the way.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_limit = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        totals.withColumn("weight", weight)
        .withColumn("limit", F.lit(MOST_COPIES) * F.col("source_size"))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
        .withColumn("weight_left", F.sum("weight").over(onwards))
        .withColumn("level", F.max(F.col("left") / F.col("weight_left")).over(everything))
        .withColumn("target", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")))
        .select(*totals.columns, F.coalesce("target", F.lit(0.0)).alias("target"))
    )


def _rate(tilt: Column, size: Column) -> Column:
    return F.least(F.lit(float(MOST_COPIES)), F.exp(F.greatest(F.lit(-700.0), F.least(F.lit(50.0), tilt * size))))


def balance_rates(cells: DataFrame, targets: DataFrame, steps: int = 40, check_every: int = 8) -> DataFrame:
    """``targets`` with the ``tilt`` of each source.

    ``cells`` counts documents by source and size.  A Newton step on the logarithm
    of the words taken is used where it stays between the known bounds, else
    their middle.  Sums are exact decimals, so their order does not matter.
    """
    state = targets.select(
        "source",
        "target",
        F.lit(0.0).alias("tilt"),
        (F.least(F.lit(0.0), F.log(F.col("target") / F.col("source_size"))) / F.col("shortest")).alias("low"),
        (F.log(F.lit(float(MOST_COPIES))) / F.col("shortest")).alias("high"),
    ).where((F.col("target") > 0) & (F.col("target") < MOST_COPIES * F.col("source_size")))
    for step in range(steps):
        taken = F.col("words") * _rate(F.col("tilt"), F.col("size"))
        free = _rate(F.col("tilt"), F.col("size")) < MOST_COPIES
        sums = (
            cells.join(state, cells["source"].eqNullSafe(state["source"]))
            .groupBy(state["source"], "target", "tilt", "low", "high")
            .agg(
                F.sum(taken.cast(_EXACT)).cast("double").alias("g"),
                F.sum(F.when(free, taken * F.col("size")).cast(_EXACT)).cast("double").alias("slope"),
            )
        )
        above = F.col("g") > F.col("target")
        low = F.when(above, F.col("low")).otherwise(F.col("tilt"))
        high = F.when(above, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.log(F.col("g") / F.col("target")) * F.col("g") / F.col("slope")
        inside = (newton > F.col("new_low")) & (newton < F.col("new_high"))
        met = F.abs(F.col("g") - F.col("target")) <= 1e-7 * F.col("target")
        state = (
            sums.withColumn("new_low", low)
            .withColumn("new_high", high)
            .withColumn("next", F.when(inside, newton).otherwise((F.col("new_low") + F.col("new_high")) / 2))
            .select(
                "source",
                "target",
                F.when(met, F.col("tilt")).otherwise(F.col("next")).alias("tilt"),
                F.col("new_low").alias("low"),
                F.col("new_high").alias("high"),
                met.alias("met"),
            )
        )
        if (step + 1) % check_every == 0:
            state = stored(state, "mix-tilts")
            if state.where(~F.col("met")).isEmpty():
                break
        state = state.drop("met") if step + 1 < steps else state
    return targets.join(
        state.select(F.col("source").alias("_source"), "tilt"), F.col("source").eqNullSafe(F.col("_source")), "left"
    ).drop("_source")


def _close_gaps(dealt: DataFrame, rounds: int = 3) -> DataFrame:
    """Give or take one copy of the size that brings each source closest to its
    target, a few times over."""
    source = Window.partitionBy("source")
    gap = F.col("target") - F.sum(F.col("given") * F.col("size")).over(source)
    room = F.when(F.col("gap") > 0, F.col("given") < MOST_COPIES * F.col("docs")).otherwise(F.col("given") > 0)
    gain = F.abs("gap") - F.abs(F.abs("gap") - F.col("size"))
    best = F.row_number().over(source.orderBy(F.col("gain").desc_nulls_last(), "size")) == 1
    for _ in range(rounds):
        dealt = (
            dealt.withColumn("gap", gap)
            .withColumn("gain", F.when(room, gain))
            .withColumn("chosen", best & (F.col("gain") > 0))
            .withColumn("given", F.col("given") + F.when(F.col("chosen"), F.signum("gap").cast("bigint")).otherwise(0))
            .drop("gap", "gain", "chosen")
        )
    return dealt


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """``(id_col, source, size, source_size, target, copies)`` for every row.

    ``size`` counts the words of the text (null: 0) and ``copies``, 0 to 3, is how
    often the mix takes the document.  A null source is a source of its own.
    Documents without words are taken once if their source is taken at all.  The
    result depends on the rows alone, not on their order or partitions; repeated
    rows count as documents of their own.

    Within a source, sizes in order share out the wanted copies so that the
    running sum never strays by more than half a copy; single copies then close
    the gap that is left, as far as the source has documents of that size.
    """
    sizes = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
        ).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int")),
        "mix-sizes",
    )
    parts = stored(sizes.groupBy("source", "size", "part").agg(F.count(F.lit(1)).alias("docs")), "mix-parts")
    cells = parts.groupBy("source", "size").agg(F.sum("docs").alias("docs"))
    cells = stored(cells.withColumn("words", F.col("docs") * F.col("size")), "mix-cells")
    totals = cells.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.min(F.when(F.col("size") > 0, F.col("size"))).alias("shortest")
    )
    targets = stored(source_targets(totals, weights), "mix-targets")
    tilts = balance_rates(cells.where("size > 0"), targets)

    whole = F.col("target") >= MOST_COPIES * F.col("source_size")
    rate = (
        F.when(F.col("size") == 0, F.lit(1.0))
        .when(whole, F.lit(float(MOST_COPIES)))
        .when(F.col("target") <= 0, F.lit(0.0))
        .otherwise(_rate(F.col("tilt"), F.col("size")))
    )
    by_size = Window.partitionBy("source").orderBy("size")
    wanted = F.col("docs") * F.col("rate").cast("decimal(20, 9)")
    running = F.sum(wanted).over(by_size)
    dealt = (
        cells.alias("c")
        .join(tilts.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
        .select("c.source", "c.size", "c.docs", "source_size", "target", rate.alias("rate"))
        .withColumn("to", F.floor(running + F.lit(0.5)))
        .withColumn("from", F.coalesce(F.lag("to").over(by_size), F.lit(0)))
        .select("source", "size", "source_size", "target", (F.col("to") - F.col("from")).alias("given"), "docs")
    )
    cell_copies = (
        _close_gaps(dealt)
        .withColumn("each", F.floor(F.col("given") / F.col("docs")))
        .withColumn("extra", F.col("given") - F.col("each") * F.col("docs"))
        .drop("docs", "given")
    )
    # Documents of one source and size are alike: the first ``extra`` of them, by
    # part and then by id, get one copy more.
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("first", F.coalesce(F.sum("docs").over(earlier), F.lit(0))).drop("docs")
    part_copies = _same_cell(starts, cell_copies, ["source", "size"])
    within = Window.partitionBy("source", "size", "part").orderBy("id")
    ranked = sizes.withColumn("rank", F.row_number().over(within))
    copies = F.col("each") + (F.col("first") + F.col("rank") <= F.col("extra")).cast("bigint")
    return _same_cell(ranked, part_copies, ["source", "size", "part"]).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", copies.alias("copies")
    )


def _same_cell(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys``, a null equal to a null."""
    renamed = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = F.lit(True)
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_{key}"))
    return left.join(renamed, same).drop(*(f"_{k}" for k in keys))


def mixed_documents(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), id_col: str = "doc_id") -> DataFrame:
    """The mix itself: ``docs`` with each document repeated as often as it is taken.

    Rows that share an id must share their text and source, or each gets the
    copies of one of them.
    """
    same_id, taken, copy = (free_name(docs, name) for name in ("same_id", "taken", "copy"))
    copies = (
        mix_sources(docs, weights, id_col)
        .where("copies > 0")
        .groupBy(F.col(id_col).alias(same_id))
        .agg((F.sum("copies") / F.count(F.lit(1))).cast("int").alias(taken))
    )
    joined = docs.join(copies, F.col(id_col).eqNullSafe(F.col(same_id)))
    return joined.withColumn(copy, F.explode(F.sequence(F.lit(1), taken))).select(*docs.columns)
