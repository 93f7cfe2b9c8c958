"""Mixing sources to target weights that change during training.

Each source has a weight that runs linearly from a start to an end value while
training time runs from 0 to 1. Its integral is the source's demand for words.
Documents stand in a fixed order on the source's axis of words, again from the
start for each repetition; inverting the demand at a document's place gives the
time at which it is trained on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relfeat.llm.columns import carried
from relfeat.llm.running import with_running_total

# How often a document may be repeated at most.
MOST_COPIES = 3
RESULTS = ("size", "source_size", "target", "times")
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def repeating_schedule(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for sources in code point order, null last.

    Light sources fade out and heavy ones fade in, by half a unit, so that the
    weights of three neighbours add up to the same at any time.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1) % 3
    return sources.select("source", (turn * F.lit(0.5) + 1.5).alias("start"), (turn * F.lit(1.5) + 0.5).alias("end"))


def source_targets(sizes: DataFrame, schedule: DataFrame) -> DataFrame:
    """Share all words among the sources by mean weight, none above MOST_COPIES times its own.

    What a source cannot take is shared again by weight: sources are filled in
    the order in which they reach their limit. ``sizes`` (``source``,
    ``source_size``) and ``schedule`` (``source``, ``start``, ``end``) have a
    row for each source. Adds ``target``.
    """
    both = sizes.alias("n").join(schedule.alias("w"), F.col("n.source").eqNullSafe(F.col("w.source"))).select(
        "n.source", "source_size", "start", "end", ((F.col("start") + F.col("end")) / 2).alias("weight"),
        (F.col("source_size") * F.lit(float(MOST_COPIES))).alias("most"))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, 0))
              + F.col("most")) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    levels = both.withColumn("level", level)
    # The first source that stays below its limit sets the level for itself and all after it.
    free = F.when(F.col("level") * F.col("weight") < F.col("most"), F.struct(F.col("most") / F.col("weight"), "level"))
    return (levels.withColumn("free", F.min(free).over(everything)["level"])
            .select("source", "source_size", "start", "end",
                    F.least("most", F.coalesce(F.col("free") * F.col("weight"), F.col("most"))).alias("target")))


def training_time(demand: Column, start: Column, end: Column) -> Column:
    """The time at which a linear weight has used up this fraction of its whole demand."""
    mean, slope = (start + end) / 2, (end - start) / 2
    # start * t + slope * t^2 = demand * mean, in the form that also holds for a constant weight
    return 2 * demand * mean / (start + F.sqrt(F.greatest(start * start + 4 * slope * demand * mean, F.lit(0.0))))


def _timed(docs: DataFrame, own: list[Column], schedule: Callable[[DataFrame], DataFrame], id_col: str, source_col: str,
           text_col: str) -> DataFrame:
    keyed = docs.select(*own, F.xxhash64(id_col, text_col).alias("_at"), word_count(text_col).alias("size"), F.col(source_col).isNull().alias("_none"), F.coalesce(F.col(source_col), F.lit("")).alias("_source"))
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(word_count(text_col)).alias("source_size"))
    sizes = sizes.checkpoint()
    targets = source_targets(sizes, schedule(sizes.select("source"))).select(
        F.col("source").isNull().alias("_none"), F.coalesce("source", F.lit("")).alias("_source"),
        "source_size", "start", "end", "target")
    placed = with_running_total(keyed, ["_none", "_source"], F.col("_at"), "size", "_before")
    copy = F.sequence(F.lit(0), F.lit(MOST_COPIES - 1))

    def place(k: Column) -> Column:
        return k * F.col("source_size") + F.col("_before") + F.col("size") / 2

    return placed.join(targets, ["_none", "_source"]).withColumn("times", F.transform(
        F.filter(copy, lambda k: place(k) < F.col("target")),
        lambda k: training_time(place(k) / F.col("target"), F.col("start"), F.col("end"))))


def with_training_times(docs: DataFrame, schedule: Callable[[DataFrame], DataFrame] = repeating_schedule, id_col: str = "doc_id",
                        source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Add to each row the times at which it is trained on, one for each copy.

    ``schedule`` turns the distinct sources into their weights. Adds ``size``
    (words), ``source_size``, ``target`` and ``times`` (0 to MOST_COPIES
    values), and replaces columns of these names. A copy is taken if its middle lies before the source's target, so
    a source's words miss the target by at most half a document. Null is a
    source; null and empty texts have no words. Equal rows may trade places.
    """
    own, back = carried(docs, RESULTS)
    return _timed(docs, own, schedule, id_col, source_col, text_col).select(*back, *RESULTS)


def in_training_order(timed: DataFrame, *ties: str) -> DataFrame:
    """One row for each copy with its ``time``, sorted by it and then by the columns ``ties`` across partitions."""
    copies = timed.withColumn("time", F.explode("times")).drop("times")
    return copies.repartitionByRange("time", *ties).sortWithinPartitions("time", *ties)


def with_training_places(timed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add ``places``: where the copies of each row stand among all copies in training order (0, 1, ...).

    Copies with equal times stand in order of ``id_col`` and size. A small table of
    the copies in each sorted partition gives where it begins.
    """
    own, back = carried(timed, ["places"])
    rows = timed.select(*own, F.monotonically_increasing_id().alias("_row"), "times", F.col(id_col).alias("_id"), "size").checkpoint()
    copies = in_training_order(rows.select("_row", "times", "_id", "size"), "_id", "size").select(
        "_row", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")).checkpoint()
    parts = copies.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    starts = parts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_start"))
    places = copies.join(starts, "_part").groupBy("_row").agg(F.sort_array(F.collect_list(F.col("_start") + F.col("_at"))).alias("places"))
    return rows.join(places, "_row", "left").select(*back, F.coalesce("places", F.array().cast("array<bigint>")).alias("places"))


def mixed(docs: DataFrame, schedule: Callable[[DataFrame], DataFrame] = repeating_schedule, id_col: str = "doc_id",
          source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` as they are, once for each time they are trained on, in that order."""
    own, back = carried(docs)
    return in_training_order(_timed(docs, own, schedule, id_col, source_col, text_col)).select(*back)
