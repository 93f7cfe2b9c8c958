"""Columns of a table that a job passes through without reading them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relfeat.functions.expressions import col


def carried(docs: DataFrame, replaced: Iterable[str] = ()) -> tuple[list[Column], list[Column]]:
    """The columns of ``docs`` under names that no job uses, and the way back to their own.

    Columns named like one of ``replaced``, in capitals or not, are left out.
    """
    taken = {c.lower() for c in replaced}
    kept = [c for c in docs.columns if c.lower() not in taken]
    return [col(c).alias(f"_own{i}") for i, c in enumerate(kept)], [F.col(f"_own{i}").alias(c) for i, c in enumerate(kept)]
