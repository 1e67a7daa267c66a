"""Per-tweet ratios with the detection job's division rules.

A positive total over zero tweets is +Infinity, a zero total over zero tweets is NULL
(NaN in a float frame, an empty field once written), and a negative total over zero is
-Infinity. Spark's ANSI ``/`` throws on zero and ``try_divide`` gives NULL for every
case, so the rule is spelled out with ``when``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def guarded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    num_d = num.cast("double")
    den_d = den.cast("double")
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den_d != 0, num_d / den_d)
        .when(num_d > 0, F.lit(float("inf")))
        .when(num_d < 0, F.lit(float("-inf")))
        .otherwise(F.lit(None).cast("double"))
    )
