"""Array column expressions that scale to long arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once even if a lambda in `func` reads it repeatedly."""
    return transform(array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of a non-empty array. Uses stride doubling, as appending is quadratic."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda value, i: coalesce(combine(get(acc, i - stride), value), value)
        )

    exponents = sequence(lit(0), floor(log2(size(values))))
    return aggregate(
        transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
        values,
        scan_step,
    )
