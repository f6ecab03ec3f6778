"""Column expressions for the text rules of word counting.

A paragraph is one physical line. Its words are found in three steps:

1. ``standardize``: each ``--`` and each of ``. , " _ ; : ?`` becomes one space
   (a single left-to-right scan, so ``a---b`` gives ``a -b``), a space is put
   before every ``[``, and the result is lower-cased with the Unicode default
   full case mapping (final sigma included, no locale).
2. ``tokens``: the maximal runs of characters other than space, tab, LF, CR
   and form feed. Vertical tab, no-break space and zero-width space are word
   characters. A token is never empty.
3. ``term_frequency_pairs``: one ``(word, tf)`` entry per distinct word of the
   paragraph, counted inside the row so that no paragraph id and no shuffle
   are needed.

Everything here is a built-in Spark expression evaluated in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation that becomes one space: a double hyphen, or one of . , " _ ; : ?
PUNCTUATION_PATTERN = r'--|[.,"_;:?]'
# What parts tokens: space, tab, LF, CR, form feed.
DELIMITER_PATTERN = r"[ \t\n\r\f]+"
# Line breaks that end a paragraph: CRLF, a lone CR or a lone LF.
LINE_BREAK_PATTERN = r"\r\n|\r|\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def standardize(text: Column | str) -> Column:
    """Blank the listed punctuation, split off ``[``, lower-case.

    Lower-casing runs under the UNICODE collation, which has the same rules
    whatever locale the JVM was started with.
    """
    blanked = F.regexp_replace(_col(text), PUNCTUATION_PATTERN, " ")
    opened = F.replace(blanked, F.lit("["), F.lit(" ["))
    return F.collate(F.lower(F.collate(opened, "UNICODE")), "UTF8_BINARY")


def tokens(clean: Column | str) -> Column:
    """Words of an already standardized text, in order, as ``ARRAY<STRING>``.

    Splitting takes time in proportion to the text; extracting every match
    would copy the whole text once for each word.
    """
    return F.array_remove(F.split(_col(clean), DELIMITER_PATTERN), "")


def words(text: Column | str) -> Column:
    """Words of a raw paragraph: ``tokens(standardize(text))``."""
    return tokens(standardize(text))


def paragraph_array(text: Column | str) -> Column:
    """Split a stored text into its physical lines, as a line reader would.

    CRLF, CR and LF each end a line. A break at the very end adds no empty
    line, empty text is one empty line and NULL text gives NULL (no lines).
    """
    t = _col(text)
    parts = F.split(t, LINE_BREAK_PATTERN, -1)
    trailing_break = (F.size(parts) > 1) & (F.element_at(parts, -1) == F.lit(""))
    return F.when(trailing_break, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def split_keyed_line(line: Column | str, sep: str = "\t") -> tuple[Column, Column]:
    """Key and text of a ``key<TAB>text`` line, split at the first separator.

    A line without a separator is all key and has empty text.
    """
    parts = F.split(_col(line), _regex_literal(sep), 2)
    return F.get(parts, 0), F.coalesce(F.get(parts, 1), F.lit(""))


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in s)


def sorted_run_starts(sorted_words: Column | str, key: Callable[[Column], Column] = lambda e: e) -> Column:
    """0-based positions where a new run of equal words begins in a sorted array; ``key`` gives an element's word."""
    s = _col(sorted_words)
    starts = F.filter(
        F.sequence(F.lit(0), F.size(s) - 1),
        lambda i: (i == 0) | (key(F.get(s, i)) != key(F.get(s, i - 1))),
    )
    return F.when(F.size(s) == 0, F.array().cast("array<int>")).otherwise(starts)


def run_length_pairs(sorted_words: Column | str, starts: Column | str) -> Column:
    """``ARRAY<STRUCT<word, tf>>`` from a sorted word array and its run starts."""
    s = _col(sorted_words)
    st = _col(starts)
    return F.transform(
        st,
        lambda p, j: F.struct(
            F.get(s, p).alias("word"),
            (F.coalesce(F.get(st, j + 1), F.size(s)) - p).cast("bigint").alias("tf"),
        ),
    )
