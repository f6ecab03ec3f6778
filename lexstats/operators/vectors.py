"""Aggregations over vectors: position-wise sums, length checks, duplicates.

Position-wise sums explode each vector into ``(position, element)`` rows and
sum per ``(group, position)`` with partial aggregation, so a group holding a
large share of the rows is pre-summed in every task. Only the per-position
sums (as many as the vector is wide) are then gathered per group, never the
group's vectors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexstats.functions.vectors import has_nan

_N = "__lexstats_n"
_POS = "__lexstats_pos"
_X = "__lexstats_x"
_S = "__lexstats_s"


def _element_sum(kind: str):
    if kind == "long":
        # Decimal partial sums are exact whatever the row order; the final cast
        # fails the job when the total does not fit 64 bits.
        return lambda c: F.sum(c.cast("decimal(38,0)"))
    return lambda c: F.sum(c)


def _finish(kind: str):
    if kind == "long":
        return lambda c: c.cast("bigint")
    return lambda c: c


def vector_sums(
    df: DataFrame,
    keys: Sequence[str],
    vec: str = "vec",
    kind: str = "long",
    width: int | None = None,
) -> DataFrame:
    """Position-wise sum of the vectors of each group: ``keys…, vec``.

    NULL vectors are skipped. A group whose non-NULL vectors all have length
    n gets the length-n vector of sums; no non-NULL vector (or n = 0) gives
    ``[]``; unequal lengths give NULL. ``kind`` is ``"long"`` (exact 64-bit,
    overflow fails) or ``"double"`` (IEEE sums). With ``keys`` empty the
    result is one row, also for an empty input. ``width`` may be given when
    every vector is known to have exactly that length; the sum then takes a
    single aggregation.
    """
    keys = list(keys)
    add = _element_sum(kind)
    fin = _finish(kind)
    etype = "bigint" if kind == "long" else "double"
    v = F.col(vec)
    n = F.when(v.isNotNull(), F.size(v))
    if width is not None:
        agg = df.groupBy(*keys).agg(
            F.min(n).alias("min_n"),
            F.max(n).alias("max_n"),
            *[add(F.get(v, i)).alias(f"s{i}") for i in range(width)],
        )
        summed = F.array(*[fin(F.col(f"s{i}")) for i in range(width)]).cast(f"array<{etype}>")
        vec_out = (
            F.when(F.col("max_n").isNull(), F.array().cast(f"array<{etype}>"))
            .when((F.col("min_n") != width) | (F.col("max_n") != width), F.lit(None).cast(f"array<{etype}>"))
            .otherwise(summed)
        )
        return agg.select(*keys, vec_out.alias(vec))

    exploded = df.select(*keys, n.alias(_N), F.posexplode_outer(v).alias(_POS, _X))
    per_position = exploded.groupBy(*keys, _POS).agg(
        add(F.col(_X)).alias(_S),
        F.min(_N).alias("min_n"),
        F.max(_N).alias("max_n"),
    )
    per_group = per_position.groupBy(*keys).agg(
        F.min("min_n").alias("min_n"),
        F.max("max_n").alias("max_n"),
        F.sort_array(
            F.collect_list(F.when(F.col(_POS).isNotNull(), F.struct(F.col(_POS), F.col(_S))))
        ).alias("sums"),
    )
    summed = F.transform("sums", lambda e: fin(e[_S])).cast(f"array<{etype}>")
    vec_out = (
        F.when(F.col("max_n").isNull() | (F.col("max_n") == 0), F.array().cast(f"array<{etype}>"))
        .when(F.col("min_n") != F.col("max_n"), F.lit(None).cast(f"array<{etype}>"))
        .otherwise(summed)
    )
    return per_group.select(*keys, vec_out.alias(vec))


def ragged_groups(df: DataFrame, key: str = "group_key", vec: str = "vec") -> DataFrame:
    """Groups whose non-NULL vectors have at least two distinct lengths.

    Columns: ``key, min_len, max_len, lengths, vectors`` (all counts BIGINT).
    """
    by_len = (
        df.where(F.col(vec).isNotNull())
        .select(key, F.size(vec).cast("bigint").alias("len"))
        .groupBy(key, "len")
        .agg(F.count(F.lit(1)).alias("vectors"))
    )
    per_group = by_len.groupBy(key).agg(
        F.min("len").alias("min_len"),
        F.max("len").alias("max_len"),
        F.count(F.lit(1)).alias("lengths"),
        F.sum("vectors").alias("vectors"),
    )
    return per_group.where(F.col("lengths") >= 2)


def _zero_normalized(vec: str):
    # +0.0 for both zeros, so that 0.0 and -0.0 fall into one group.
    return F.transform(F.col(vec), lambda e: F.when(e == 0.0, F.lit(0.0)).otherwise(e))


# So many of the most copied values are joined by broadcast. Any other value
# holds less than one row in HOT_VALUES, whatever the data size.
HOT_VALUES = 1000


def _value_key(id_col: str, vec: str, kind: str) -> Column:
    """SHA-256 of a vector's value: 32 bytes that stand for it in shuffles, however long it is."""
    value = F.col(vec) if kind == "long" else _zero_normalized(vec)
    text = F.array_join(value.cast("array<string>"), ",", "null")
    if kind == "double":
        # NaN equals nothing: such a vector has a key of its own.
        text = F.when(has_nan(vec), F.concat(F.lit("id "), F.col(id_col).cast("string"))).otherwise(text)
    return F.unhex(F.sha2(text.cast("binary"), 256))


def first_equal_ids(df: DataFrame, id_col: str = "vec_id", vec: str = "vec", kind: str = "long") -> DataFrame:
    """For each non-NULL vector, the smallest id among the vectors equal to it.

    Columns: ``id_col, first_equal_id``. Vectors are equal when lengths and
    elements match. For ``kind="double"`` elements compare as IEEE doubles:
    0.0 equals -0.0 and NaN equals nothing, so a vector holding NaN is its own
    first.

    Only ids and SHA-256 keys of the vectors are shuffled. The smallest id of
    each repeated value is joined back to its copies in two steps, so that a
    value copied very many times never lands in one task: the ``HOT_VALUES``
    most copied values are broadcast and joined where the rows lie, the
    remaining values, each a small share, take an ordinary shuffled join.
    """
    keyed = df.where(F.col(vec).isNotNull()).select(id_col, _value_key(id_col, vec, kind).alias("key"))
    keyed = keyed.where(F.col("key").isNotNull())
    firsts = keyed.groupBy("key").agg(F.min(id_col).alias("first_equal_id"), F.count(F.lit(1)).alias("copies"))
    repeated = firsts.where(F.col("copies") > 1)
    hot = repeated.orderBy(F.desc("copies"), "key").limit(HOT_VALUES).select("key", F.col("first_equal_id").alias("hot_first"))
    tagged = keyed.join(F.broadcast(hot), on="key", how="left")
    # Rows that have their answer go on under their own id, which matches no key and spreads them evenly.
    key = F.when(F.col("hot_first").isNull(), F.col("key")).otherwise(F.col(id_col).cast("string").cast("binary"))
    rest = tagged.select(id_col, "hot_first", key.alias("key")).join(repeated.select("key", "first_equal_id"), on="key", how="left")
    return rest.select(id_col, F.coalesce("hot_first", "first_equal_id", id_col).alias("first_equal_id"))
