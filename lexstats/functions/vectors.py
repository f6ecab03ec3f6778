"""Column expressions for integer and floating-point vectors.

A vector is ``ARRAY<BIGINT>`` or ``ARRAY<DOUBLE>`` without NULL elements.
These helpers build, read, compare and print them as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pack(cols: tuple[Column | str, ...], element_type: str) -> Column:
    cs = [_c(c) for c in cols]
    any_null = F.lit(False)
    for c in cs:
        any_null = any_null | c.isNull()
    # Vectors hold no NULL elements: a missing value gives no vector at all.
    return F.when(~any_null, F.array(*cs).cast(f"array<{element_type}>"))


def pack_long_vector(*cols: Column | str) -> Column:
    """``ARRAY<BIGINT>`` of the given columns; NULL when any of them is NULL."""
    return _pack(cols, "bigint")


def pack_double_vector(*cols: Column | str) -> Column:
    """``ARRAY<DOUBLE>`` of the given columns (values unchanged); NULL when any is NULL."""
    return _pack(cols, "double")


def vector_length(vec: Column | str) -> Column:
    """Number of elements as BIGINT; NULL for a NULL vector."""
    v = _c(vec)
    return F.when(v.isNotNull(), F.size(v).cast("bigint"))


def vector_element(vec: Column | str, i: int) -> Column:
    """Element at 0-based position ``i``; NULL when the vector is NULL or shorter."""
    return F.get(_c(vec), i)


def long_vector_equals(a: Column | str, b: Column | str) -> Column:
    """True when both are non-NULL with equal length and elements; never NULL."""
    return F.coalesce(_c(a) == _c(b), F.lit(False))


def double_vector_equals(a: Column | str, b: Column | str) -> Column:
    """As ``long_vector_equals`` under IEEE comparison of the elements.

    NaN equals nothing, so a vector holding NaN equals no vector; 0.0 equals
    -0.0. Spark's own array equality would treat NaN as equal to NaN.
    """
    x, y = _c(a), _c(b)
    return F.coalesce((x == y) & ~F.exists(x, lambda e: F.isnan(e)), F.lit(False))


def has_nan(vec: Column | str) -> Column:
    """True when a double vector holds a NaN element."""
    return F.exists(_c(vec), lambda e: F.isnan(e))


def format_vector(vec: Column | str) -> Column:
    """Elements joined by single commas; ``[]`` gives '' and NULL stays NULL.

    Integers print in base 10; doubles print as text that parses back to the
    same double (NaN, Infinity, -Infinity and -0.0 included).
    """
    return F.array_join(_c(vec).cast("array<string>"), ",")
