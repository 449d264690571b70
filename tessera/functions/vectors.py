"""Vector expressions over ARRAY<DOUBLE> columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sq_dist(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equal-width vectors."""
    diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def euclid(a: Column, b: Column) -> Column:
    return F.sqrt(sq_dist(a, b))


def vec_text(vec: Column) -> Column:
    """Space-separated decimals that parse back to exactly the same doubles.

    Spark renders a double as its shortest round-trip decimal (Java's
    algorithm), so casting each element to string loses nothing.
    """
    return F.array_join(F.transform(vec, lambda x: x.cast("string")), " ")


def sq_dist_unrolled(a: Column, b: Column, width: int) -> Column:
    """Squared distance written out for vectors of at most ``width`` elements.

    Plain element arithmetic compiles into whole-stage code, unlike the
    lambdas of ``sq_dist``; elements past a vector's own width are null
    and add nothing.  Both vectors must have the same width.
    """
    diffs = [F.get(a, i) - F.get(b, i) for i in range(width)]
    terms = [F.coalesce(d * d, F.lit(0.0)) for d in diffs]
    total = terms[0] if terms else F.lit(0.0)
    for t in terms[1:]:
        total = total + t
    return total
