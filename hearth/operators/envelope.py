"""The lowest of several straight lines, stretch by stretch, within one row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Shorter stretches are rounding noise.
LEAST_STRETCH = 1e-9


def lowest_stretches(lines: Column) -> Column:
    """Where between 0 and 1 each line lies below all others: structs of ``start``, ``end`` and ``line``, by rising start.

    ``lines`` is an array of structs with ``slope``, ``height`` (at 0) and ``name``; of equal lines the one of smallest
    name counts.  A line is lowest from its last crossing with a steeper line to its first with a flatter one.
    """

    def stretch(line: Column) -> Column:
        def narrowed(bounds: Column, other: Column) -> Column:
            crossing = (other["height"] - line["height"]) / (line["slope"] - other["slope"])
            ahead = F.struct(other["height"], other["name"]) < F.struct(line["height"], line["name"])
            return F.struct(
                F.when(other["slope"] > line["slope"], F.greatest(bounds["start"], crossing)).otherwise(bounds["start"]).alias("start"),
                F.when(other["slope"] < line["slope"], F.least(bounds["end"], crossing))
                .when((other["slope"] == line["slope"]) & ahead, F.lit(-1.0)).otherwise(bounds["end"]).alias("end"))

        whole = F.struct(F.lit(0.0).alias("start"), F.lit(1.0).alias("end"))
        return F.aggregate(lines, whole, narrowed, lambda b: F.struct(b["start"].alias("start"), b["end"].alias("end"), line.alias("line")))

    return F.array_sort(F.filter(F.transform(lines, stretch), lambda s: s["end"] - s["start"] >= LEAST_STRETCH))
