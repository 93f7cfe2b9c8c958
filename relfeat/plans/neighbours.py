"""Default rates among the training applications most similar in outside scores.

Training applications with equal scores are one point. Points are sorted along a
curve that keeps near ones together and cut into cells of bounded size; the
cells' bounding boxes are all that every task knows. An application first asks
the nearest cell how far away its neighbours are at most, and then each cell
that lies within this distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relfeat.functions.expressions import missing_as_null
from relfeat.plans import credit as K
from relfeat.session import checkpoint_root
from relfeat.sources.tables import read_table

SCORES = ["EXT_SCORE_1", "EXT_SCORE_2", "EXT_SCORE_3"]
NEIGHBOURS = 100
# Distances that differ by no more count as equal.
TOLERANCE = 1e-9
# Points of a cell, and the number of cells from which on they hold more.
CELL_POINTS = 1 << 12
MOST_CELLS = 1 << 14
# Applications that one task compares with a cell.
VISITORS = 1 << 14
# Distances held at once, which bounds a task's memory.
DISTANCES_AT_ONCE = 1 << 20
# ``gaps`` tells which scores are missing; only applications with the same gaps are comparable.
AXES = ["x", "y", "z"]
PLACE = ["gaps", *AXES]
PLACE_TYPES = "gaps int, x double, y double, z double"
NEAR = pa.list_(pa.struct([("d", pa.float64()), ("n", pa.int64()), ("bad", pa.int64())]))
BITS = 20


def _placed(applications: DataFrame) -> DataFrame:
    """Add the place of each application; a missing score counts as 0 on its axis."""
    scores = [missing_as_null(c, applications.schema[c].dataType).cast("double") for c in SCORES]
    gaps = reduce(Column.__add__, [s.isNull().cast("int") * 2 ** i for i, s in enumerate(scores)])
    return applications.select("*", gaps.alias("gaps"), *[
        (F.coalesce(s, F.lit(0.0)) + 0.0).alias(a) for s, a in zip(scores, AXES, strict=True)])


def _cells(points: DataFrame) -> DataFrame:
    """Deal points to cells (``cell``) along the curve that takes the bits of all axes in turn."""
    steps = " | ".join(f"shiftleft(shiftright(cast({a} * {2 ** BITS - 1} as bigint), k) & 1L, 3 * k + {i})" for i, a in enumerate(AXES))
    curve = F.expr(f"aggregate(sequence(0, {BITS - 1}), 0L, (code, k) -> code | {steps})")
    cells = min(MOST_CELLS, points.count() // CELL_POINTS + 1)
    return points.repartitionByRange(cells, "gaps", curve, *AXES).withColumn("cell", F.spark_partition_id()).checkpoint()


def _visits(places: DataFrame, boxes: pd.DataFrame) -> DataFrame:
    """The cells (``cell``) that each place has to ask.

    With a column ``reach``, these are all within that distance. Without it, it
    is the nearest cell with enough applications to bound the distance
    (``bounded``), or every comparable cell if none has enough, without a limit.
    """
    shared = places.sparkSession.sparkContext.broadcast({gaps: cells for gaps, cells in boxes.groupby("gaps")})

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for gaps, asking in batch.groupby("gaps"):
                if gaps not in shared.value:
                    continue
                near = shared.value[gaps]
                low, high = (near[[a + end for a in AXES]].to_numpy() for end in ("_low", "_high"))
                full = near["n"].to_numpy() > NEIGHBOURS
                at_once = max(1, DISTANCES_AT_ONCE // len(near))
                for first in range(0, len(asking), at_once):
                    some = asking.iloc[first:first + at_once]
                    at = some[AXES].to_numpy()[:, None]
                    away = np.sqrt((np.maximum(0, np.maximum(low - at, at - high)) ** 2).sum(axis=2))
                    if "reach" in some:
                        asked = away <= some["reach"].to_numpy()[:, None] + TOLERANCE
                    elif full.any():
                        asked = np.arange(len(near)) == np.where(full, away, np.inf).argmin(axis=1)[:, None]
                    else:
                        asked = np.ones(away.shape, bool)
                    row, cell = np.nonzero(asked)
                    reach = some["reach"].to_numpy()[row] if "reach" in some else np.inf
                    yield some[PLACE].iloc[row].assign(reach=reach, cell=near["cell"].to_numpy()[cell], bounded=bool(full.any()))

    return places.mapInPandas(route, f"{PLACE_TYPES}, reach double, cell int, bounded boolean")


def nearest_in_cell(asking: pa.Table, points: pa.Table) -> pa.Table:
    """For each asking place the points of a cell that may be among its neighbours, as (distance, n, bad).

    No neighbour is farther away than the place's ``reach``.
    """
    gaps = points["gaps"].to_numpy()
    parts = [asking.slice(0, 0).select(PLACE).append_column("near", pa.array([], NEAR))]
    for gap in np.unique(asking["gaps"].to_numpy()):
        some = asking.filter(pa.array(asking["gaps"].to_numpy() == gap))
        near = points.filter(pa.array(gaps == gap))
        at, to = (np.stack([t[a].to_numpy() for a in AXES], axis=1) for t in (some, near))
        reach = some["reach"].to_numpy()
        n, bad, last = near["n"].to_numpy(), near["bad"].to_numpy(), min(NEIGHBOURS, len(near) - 1)
        at_once = max(1, DISTANCES_AT_ONCE // len(near))
        for first in range(0, len(at), at_once):
            away = np.sqrt(sum((at[first:first + at_once, i, None] - to[None, :, i]) ** 2 for i in range(len(AXES))))
            farthest = np.minimum(np.partition(away, last, axis=1)[:, last], reach[first:first + at_once])
            kept = away <= farthest[:, None] + TOLERANCE
            _, point = np.nonzero(kept)
            found = pa.StructArray.from_arrays([pa.array(v) for v in (away[kept], n[point], bad[point])], fields=list(NEAR.value_type))
            ends = np.concatenate([[0], np.cumsum(kept.sum(axis=1))]).astype(np.int32)
            parts.append(some.slice(first, at_once).select(PLACE).append_column("near", pa.ListArray.from_arrays(pa.array(ends), found, type=NEAR)))
    return pa.concat_tables(parts)


def _answers(visits: DataFrame, points: DataFrame) -> DataFrame:
    """Let every visited cell answer; a cell with many visitors is copied to several tasks."""
    parts = visits.groupBy("cell").agg(F.ceil(F.count("*") / VISITORS).cast("int").alias("parts"))
    asking = visits.join(parts, "cell").withColumn("part", F.expr("cast(pmod(xxhash64(x, y, z), parts) as int)"))
    copies = points.join(parts, "cell").withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
    return (asking.select(*PLACE, "reach", "cell", "part").groupBy("cell", "part")
            .cogroup(copies.select(*PLACE, "n", "bad", "cell", "part").groupBy("cell", "part"))
            .applyInArrow(nearest_in_cell, f"{PLACE_TYPES}, near array<struct<d: double, n: bigint, bad: bigint>>"))


def _nearest(count: int) -> Column:
    """Applications (``n``) and defaults (``bad``) up to the distance of the ``count``-th, or all if there are fewer."""
    return F.expr(
        f"aggregate(near, named_struct('n', 0L, 'bad', 0L, 'd', 0D), (a, p) -> if(a.n >= {count} and p.d > a.d + {TOLERANCE}D, a,"
        f" named_struct('n', a.n + p.n, 'bad', a.bad + p.bad, 'd', if(a.n >= {count}, a.d, p.d))))")


def neighbour_rates(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """(SK_ID_CURR, neighbours, default_rate) of every row of both tables.

    Neighbours are the 100 nearest training applications that miss the same
    outside scores, and all others as near as the last of them. An application
    is not its own neighbour, so its label never affects its own rate. Without
    neighbours the rate is null.
    """
    checkpoint_root(training.sparkSession)
    known = _placed(training.select(K.CURR, F.col(K.LABEL).cast("bigint").alias("own"), *SCORES))
    asking = _placed(scoring.select(K.CURR, F.lit(None).cast("bigint").alias("own"), *SCORES))
    rows = (known.withColumn("is_known", F.lit(True)).union(asking.withColumn("is_known", F.lit(False)))
            .select(K.CURR, "own", "is_known", *PLACE))
    points = _cells(known.groupBy(*PLACE).agg(F.count("*").alias("n"), F.sum("own").alias("bad")))
    boxes = points.groupBy("cell", "gaps").agg(F.sum("n").alias("n"), *[
        end(a).alias(a + name) for a in AXES for end, name in ((F.min, "_low"), (F.max, "_high"))]).toPandas()
    first = _visits(rows.select(*PLACE).distinct(), boxes).checkpoint()
    reach = _answers(first.where("bounded"), points).select(*PLACE, F.array_max("near.d").alias("reach"))
    visits = _visits(reach, boxes).union(first.where("not bounded")).checkpoint()
    near = _answers(visits, points).groupBy(*PLACE).agg(F.array_sort(F.flatten(F.collect_list("near"))).alias("near"))
    # A training application is the nearest to itself, so it takes one more and leaves itself out.
    rates = near.select(*PLACE, _nearest(NEIGHBOURS).alias("others"), _nearest(NEIGHBOURS + 1).alias("with_own"))
    return (rows.join(rates, PLACE, "left")
            .withColumn("neighbours", F.coalesce(F.expr("if(is_known, with_own.n - 1, others.n)"), F.lit(0).cast("bigint")))
            .withColumn("bad", F.expr("if(is_known, with_own.bad - own, others.bad)"))
            .select(K.CURR, "neighbours", F.expr("if(neighbours > 0, bad / neighbours, null)").alias("default_rate")))


def neighbour_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate among the training applications most similar to each application in outside scores."""
    return neighbour_rates(read_table(spark, data_dir, K.APPLICATION_TRAIN), read_table(spark, data_dir, K.APPLICATION_TEST))
