"""Mixing sources to target weights, with DataFrame operations only.

Sources share the corpus size in words by their weights; no source is repeated
more often than allowed, and what it can't take goes to the others.  Whole
epochs of a source come first.  The rest of its target is an
Efraimidis-Spirakis sample: each document draws an exponential key divided by
its quality, and the smallest keys win until their sizes fill the rest.

The prefix sums over the sorted keys run in two levels, so that no source is
sorted in one task: sizes are summed per key range, the range in which the
target is reached is found from these sums, and only that range is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefold.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
JUNK_SYMBOLS = "#*$%&|<>"


def text_quality(text: Column) -> Column:
    """From 0.05 to 1: the square of the share of characters that aren't junk symbols."""
    clean = F.try_divide(F.length(F.translate(text, JUNK_SYMBOLS, "")), F.length(text))
    return F.greatest(F.lit(0.05), F.coalesce(F.pow(clean, 2.0), F.lit(1.0)))


def drawn(documents: DataFrame, seed: int) -> DataFrame:
    """Each document with its ``size`` in words, its ``draw`` (exponential key
    over quality) and a ``source_key`` that sorts by code point, null last."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return documents.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "draw": -F.log(uniform) / text_quality(F.col("text")),
        "source_key": F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), "source")),
    })


def source_targets(totals: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """The words each source should give: ``weights``, repeating in order of
    the sources, share the sum of all sizes; a source over ``most_repeats``
    times its own size stops there and the others share the excess."""
    order = Window.orderBy("source_key")
    ranked = totals.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights)) + 1)
    ).withColumn("most", F.col("source_size") * float(most_repeats)).withColumn("full_at", F.col("most") / F.col("weight"))
    by_full = Window.orderBy("full_at", "source_key")
    everything = by_full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The share of one unit of weight, if all sources that fill up earlier are full.
    levels = ranked.withColumn(
        "level",
        (F.sum("source_size").over(everything)
         - F.coalesce(F.sum("most").over(by_full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        / F.sum("weight").over(by_full.rowsBetween(0, Window.unboundedFollowing)),
    )
    first_open = F.first(F.when(F.col("level") < F.col("full_at"), F.col("level")), ignorenulls=True).over(everything)
    return levels.withColumn("open", first_open).select(
        "source_key", "source_size",
        F.when(F.col("level") < F.col("full_at"), F.least("most", F.col("open") * F.col("weight"))).otherwise(F.col("most")).alias("target"),
    )


def mixing_plan(
    draws: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most_repeats: int = 3, ranges: int = 1024
) -> DataFrame:
    """Per source: size, target, whole ``epochs``, and up to which draw its
    documents come once more (``last_range``, and ``last_draw`` within it)."""
    ranged = draws.withColumn("range", F.floor(F.col("draw") * ranges))
    sums = ranged.groupBy("source_key", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(sums.groupBy("source_key").agg(F.sum("range_size").alias("source_size")), weights, most_repeats)
    targets = targets.withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    ).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    earlier = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    reached = (
        sums.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
        .join(targets, "source_key").filter(F.col("before") <= F.col("rest"))
        .groupBy("source_key", "source_size", "target", "epochs", "rest")
        .agg(F.max("range").alias("last_range"), F.max("before").alias("before"))
    )
    running = Window.partitionBy("source_key").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    # A document is taken if that brings the sum closer to the target.
    last = (
        ranged.join(reached.select("source_key", F.col("last_range").alias("range"), "before", "rest"), ["source_key", "range"])
        .withColumn("middle", F.col("before") + F.sum("size").over(running) - F.col("size") / 2)
        .filter((F.col("middle") <= F.col("rest")) & (F.col("rest") > 0))
        .groupBy("source_key").agg(F.max("draw").alias("last_draw"))
    )
    return reached.join(last, "source_key", "left").select(
        "source_key", "source_size", "target", "epochs", "last_range", "last_draw", F.lit(ranges).alias("ranges")
    )


def with_copies(draws: DataFrame, plan: DataFrame) -> DataFrame:
    """``draws`` with the plan's columns and ``copies``: how often the mix takes each document."""
    once_more = (F.floor(F.col("draw") * F.col("ranges")) < F.col("last_range")) | F.coalesce(
        F.col("draw") <= F.col("last_draw"), F.lit(False)
    )
    # One row per source.  While they are few, no document moves to its source's row.
    few = plan.count() <= 100_000
    return draws.join(F.broadcast(plan) if few else plan, "source_key").withColumn("copies", F.col("epochs") + once_more.cast("int"))


def mixed_sizes(documents: DataFrame, seed: int = 11) -> DataFrame:
    """Every document with the words that the mix takes from it.

    A null text has size 0, a null source is a source of its own, rows alike
    in id and text are taken or left together, an empty table gives no rows.
    """
    draws = checkpointed(drawn(documents.select("doc_id", "text", "source"), seed).drop("text"))
    return with_copies(draws, checkpointed(mixing_plan(draws))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def mix_documents(documents: DataFrame, seed: int = 11) -> DataFrame:
    """The mixed corpus: the documents' own columns, a row for each time the mix takes a document."""
    columns = [F.col(f"d.{c}") for c in documents.columns]
    whole = F.struct(*(F.col(c) for c in documents.columns)).alias("d")
    draws = drawn(documents.select("doc_id", "text", "source", whole), seed)
    plan = checkpointed(mixing_plan(checkpointed(draws.select("doc_id", "source_key", "size", "draw"))))
    rows = draws.drop("text", "doc_id", "source")
    taken = with_copies(rows, plan)
    return taken.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*columns)
