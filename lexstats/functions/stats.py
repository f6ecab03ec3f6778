"""Column expressions for statistics records and their text form.

Text form of one statistics row (the jobs' output line)::

    word<TAB>para_count,total_count,sum_squares,mean,variance

Counts are plain base-10 integers. Mean and variance are written with the
shortest-round-trip decimal text of the JVM, so parsing a line back yields
bit-identical doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A count field: one or more ASCII digits (its value must also fit 64 bits).
COUNT_FIELD = r"[0-9]+"
# A mean or variance field: optional sign, digits with an optional point,
# optional exponent with E or e. No spaces.
DECIMAL_FIELD = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# The five numbers after the tab: three counts, then mean and variance. Nothing
# may follow, not even the line break that `$` would allow.
STATS_VALUE_PATTERN = f"^{COUNT_FIELD},{COUNT_FIELD},{COUNT_FIELD},{DECIMAL_FIELD},{DECIMAL_FIELD}\\z"

# Reasons a text line is not a statistics line, in the order they are checked.
REJECT_REASONS = ["no_tab", "empty_word", "field_count", "not_number", "bad_counts"]


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_double(x: Column | str) -> Column:
    """Decimal text of a double that parses back to the same double."""
    return _c(x).cast("string")


def stats_value_text(
    para_count: Column | str = "para_count",
    total_count: Column | str = "total_count",
    sum_squares: Column | str = "sum_squares",
    mean: Column | str = "mean",
    variance: Column | str = "variance",
) -> Column:
    """The five numbers joined by single commas."""
    return F.concat_ws(
        ",",
        _c(para_count).cast("string"),
        _c(total_count).cast("string"),
        _c(sum_squares).cast("string"),
        format_double(mean),
        format_double(variance),
    )


def stats_line(word: Column | str = "word") -> Column:
    """``word<TAB>five numbers`` for a statistics row."""
    return F.concat(_c(word), F.lit("\t"), stats_value_text())


def stats_record(
    para_count: Column | str = "para_count",
    total_count: Column | str = "total_count",
    sum_squares: Column | str = "sum_squares",
    mean: Column | str = "mean",
    variance: Column | str = "variance",
) -> Column:
    """``STRUCT<counts ARRAY<BIGINT>, stats ARRAY<DOUBLE>>`` of one statistics row."""
    return F.struct(
        F.array(_c(para_count), _c(total_count), _c(sum_squares)).cast("array<bigint>").alias("counts"),
        F.array(_c(mean), _c(variance)).cast("array<double>").alias("stats"),
    )


def counts_are_consistent(
    para_count: Column | str = "para_count",
    total_count: Column | str = "total_count",
    sum_squares: Column | str = "sum_squares",
) -> Column:
    """``1 <= para_count <= total_count <= sum_squares`` (NULL when a count is NULL)."""
    p, t, s = _c(para_count), _c(total_count), _c(sum_squares)
    return (p >= 1) & (p <= t) & (t <= s)


def stats_line_fields(line: Column | str = "line") -> dict[str, Column]:
    """Field expressions of a line, meaningful for lines that pass ``is_stats_line``."""
    ln = _c(line)
    fields = F.split(F.substr(ln, F.instr(ln, "\t") + 1), ",", -1)
    out = {"word": F.substring_index(ln, "\t", 1)}
    for i, name in enumerate(["para_count", "total_count", "sum_squares"]):
        out[name] = F.get(fields, i).try_cast("bigint")
    for i, name in ((3, "mean"), (4, "variance")):
        out[name] = F.get(fields, i).try_cast("double")
    return out


def is_stats_line(line: Column | str = "line") -> Column:
    """True for a valid statistics line (the checks of ``parsed_stats_line`` in one test)."""
    ln = _c(line)
    tab = F.instr(ln, "\t")
    f = stats_line_fields(ln)
    ok = (tab > 1) & F.substr(ln, tab + 1).rlike(STATS_VALUE_PATTERN)
    for name in ["para_count", "total_count", "sum_squares", "mean", "variance"]:
        ok = ok & f[name].isNotNull()
    return F.coalesce(ok & counts_are_consistent(f["para_count"], f["total_count"], f["sum_squares"]), F.lit(False))


def parsed_stats_line(line: Column | str = "line") -> Column:
    """Parse a text output line into a struct with its fields and its check result.

    The struct has ``word``, the three counts (BIGINT), ``mean`` and
    ``variance`` (DOUBLE, nearest to their text) and ``reason``: NULL for a
    valid line, otherwise the first failing check of ``REJECT_REASONS``.
    """
    ln = _c(line)
    tab = F.instr(ln, "\t")
    word = F.substring_index(ln, "\t", 1)
    rest = F.substr(ln, tab + 1)
    fields = F.split(rest, ",", -1)
    shaped = rest.rlike(STATS_VALUE_PATTERN)
    counts = [F.when(shaped, F.get(fields, i).try_cast("bigint")) for i in range(3)]
    decimals = [F.when(shaped, F.get(fields, i).try_cast("double")) for i in range(3, 5)]
    numbers_ok = shaped
    for v in counts + decimals:
        numbers_ok = numbers_ok & v.isNotNull()
    reason = (
        F.when(tab == 0, F.lit("no_tab"))
        .when(tab == 1, F.lit("empty_word"))
        .when(F.size(fields) != 5, F.lit("field_count"))
        .when(~numbers_ok, F.lit("not_number"))
        .when(~counts_are_consistent(*counts), F.lit("bad_counts"))
    )
    return F.struct(
        word.alias("word"),
        counts[0].alias("para_count"),
        counts[1].alias("total_count"),
        counts[2].alias("sum_squares"),
        decimals[0].alias("mean"),
        decimals[1].alias("variance"),
        reason.alias("reason"),
    )
