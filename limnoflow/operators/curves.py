"""Piecewise-linear lookup of query values on keyed point curves.

Curves are small and bounded by configuration: a lake's rating table, or a
histogram CDF whose bin count grows with the logarithm of its values (under
50 points for any realistic count).  Each key's points are gathered once
into a sorted array; every query row is joined to its key's array (an
equi-join that Spark broadcasts while the curves stay under its threshold)
and finds its segment by a binary search inside the JVM.  No window orders a
key's queries, so a key holding a large share of all queries spreads over as
many tasks as its rows fill, and nothing pairs queries with curve points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def curve_arrays(points: DataFrame, keys: list[str], x: str, y: str, order: str | None = None) -> DataFrame:
    """(keys, _curve): each key's points as an array of (x, o, y) sorted by x, then ``order``."""
    tie = F.col(order) if order else F.lit(0)
    pt = F.struct(
        F.col(x).cast("double").alias("x"), tie.cast("double").alias("o"), F.col(y).cast("double").alias("y")
    )
    return points.where(F.col(x).isNotNull()).groupBy(*keys).agg(F.array_sort(F.collect_list(pt)).alias("_curve"))


def count_below(curve: Column, q: Column) -> Column:
    """Number of points of the sorted ``curve`` with x strictly below ``q`` (binary search)."""
    n = F.size(curve)
    rounds = F.sequence(F.lit(0), F.ceil(F.log2(n + 1)).cast("int"))

    def step(acc, _):
        mid = F.shiftright(acc["lo"] + acc["hi"], 1)
        right = F.struct((mid + 1).alias("lo"), acc["hi"].alias("hi"))
        left = F.struct(acc["lo"].alias("lo"), mid.alias("hi"))
        return F.when(acc["lo"] < acc["hi"], F.when(F.get(curve, mid)["x"] < q, right).otherwise(left)).otherwise(acc)

    return F.aggregate(rounds, F.struct(F.lit(0).alias("lo"), n.alias("hi")), step)["lo"]


def piecewise_linear(points: DataFrame, queries: DataFrame, keys: list[str], x: str, y: str,
                     q: str, out: str, extrapolate: bool, order: str | None = None) -> DataFrame:
    """Interpolate ``y(x)`` at each query value ``q``.

    Points are sorted by ``x`` (then ``order`` for equal x); points without x
    are ignored.  Segments are ``(x_i, x_{i+1}]``.  With ``extrapolate`` a
    value at or below the first point uses the first segment and one beyond
    the last point the last segment; without it such values give null.  A
    zero-width segment, a null query or a key with fewer than two points
    gives null.  Every query row is returned with ``out`` added.
    """
    qcols = list(queries.columns)
    j = queries.join(curve_arrays(points, keys, x, y, order), keys, "left")
    qv = F.col(q).cast("double")
    j = j.withColumn("_i", count_below(F.col("_curve"), qv))
    arr, i, n = F.col("_curve"), F.col("_i"), F.size("_curve")
    below, above = F.get(arr, i - 1), F.get(arr, i)
    if extrapolate:
        at_start, at_end = i == 0, i == n
        p0 = F.when(at_start, F.get(arr, 0)).when(at_end, F.get(arr, n - 2)).otherwise(below)
        p1 = F.when(at_start, F.get(arr, 1)).when(at_end, F.get(arr, n - 1)).otherwise(above)
    else:
        p0, p1 = below, above
    j = j.withColumn("_p0", p0).withColumn("_p1", p1)
    x0, y0, x1, y1 = F.col("_p0.x"), F.col("_p0.y"), F.col("_p1.x"), F.col("_p1.y")
    val = F.when(qv.isNotNull() & x1.isNotNull() & (x1 != x0), y0 + (y1 - y0) * F.try_divide(qv - x0, x1 - x0))
    return j.select(*qcols, val.alias(out))
