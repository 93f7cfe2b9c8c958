"""Neighbour default rates against a comparison of all pairs, on made-up applications."""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest

from relfeat.plans import neighbours

SCHEMA = "SK_ID_CURR long, TARGET int, EXT_SCORE_1 double, EXT_SCORE_2 double, EXT_SCORE_3 double"


def applications(seed: int, count: int, first: int) -> list[tuple]:
    """Scores on a coarse grid (ties), in one dense spot and far outside, some of them missing."""
    draw, rows = random.Random(seed), []
    for i in range(count):
        kind = draw.random()
        if kind < 0.4:
            scores = [0.5 + draw.random() * 1e-4 for _ in range(3)]
        elif kind < 0.7:
            scores = [draw.randint(0, 4) / 4 for _ in range(3)]
        else:
            scores = [draw.random() for _ in range(3)]
        hidden = draw.choice([(), (), (), (0,), (0, 2), (0, 1, 2)] + [(1,)] * (i % 50 == 0))
        rows.append((first + i, draw.randint(0, 1), *[None if k in hidden else s for k, s in enumerate(scores)]))
    return rows


def expected(row: tuple, training: list[tuple], itself: bool) -> tuple:
    pairs = []
    for other in training:
        if (itself and other[0] == row[0]) or any((a is None) != (b is None) for a, b in zip(row[2:], other[2:], strict=True)):
            continue
        pairs.append((math.sqrt(sum((a - b) ** 2 for a, b in zip(row[2:], other[2:], strict=True) if a is not None)), other[1]))
    pairs.sort()
    near = [bad for d, bad in pairs if d <= pairs[min(100, len(pairs)) - 1][0] + 1e-9]
    return row[0], len(near), sum(near) / len(near) if near else None


@pytest.mark.parametrize("cell_points", [150, 4096])
def test_equals_all_pairs(spark, monkeypatch, cell_points):
    monkeypatch.setattr(neighbours, "CELL_POINTS", cell_points)
    monkeypatch.setattr(neighbours, "VISITORS", 200)
    training, scoring = applications(1, 1500, 0), applications(2, 300, 10_000)
    scoring.append((20_000, 0, 0.1, None, None))
    got = neighbours.neighbour_rates(spark.createDataFrame(training, SCHEMA),
                                     spark.createDataFrame(scoring, SCHEMA).drop("TARGET")).collect()
    want = [expected(r, training, True) for r in training] + [expected(r, training, False) for r in scoring]
    found = {r.SK_ID_CURR: r for r in got}
    assert len(got) == len(want)
    for key, count, rate in want:
        assert (found[key].neighbours, found[key].default_rate) == (count, rate)


def test_without_training_applications(spark):
    none = spark.createDataFrame([], SCHEMA)
    got = neighbours.neighbour_rates(none, spark.createDataFrame([(1, 0, 0.5, None, 0.5)], SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(1, 0, None)]


def test_cells_leave_out_points_beyond_reach():
    """Only points that can still be neighbours are sent on, however many a cell holds."""
    place = {"gaps": [0], "y": [0.0], "z": [0.0]}
    points = pa.table({"x": [i / 100 for i in range(100)], "n": [1] * 100, "bad": [0] * 100, **{k: v * 100 for k, v in place.items()}})
    for reach, count in ((0.105, 11), (math.inf, 100)):
        got = neighbours.nearest_in_cell(pa.table({"x": [0.0], "reach": [reach], **place}), points)
        assert sorted(p["d"] for p in got["near"].to_pylist()[0]) == pytest.approx([i / 100 for i in range(count)])
