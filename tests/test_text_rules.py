"""Paragraph splitting, standardization and tokenization rules."""

from __future__ import annotations

import pytest

from lexstats.operators import words as W
from tests.helpers import texts

# (input, expected words) pairs derived by hand from the text rules.
TOKEN_CASES = [
    ('A.b,c"d_e;f:g?h', ["a", "b", "c", "d", "e", "f", "g", "h"]),
    ("a--b a---b a----b well-known", ["a", "b", "a", "-b", "a", "b", "well-known"]),
    ("see[1] [Note]", ["see", "[1]", "[note]"]),
    ("Don't stop! (now)", ["don't", "stop!", "(now)"]),
    ("3.14", ["3", "14"]),
    ("a\tb\fc", ["a", "b", "c"]),
    ("a\u000bb a\u00a0b", ["a\u000bb", "a\u00a0b"]),
    ("ÉCOLE", ["école"]),
    (".,;", []),
    ("", []),
    ("see[1] Don't 3.14", ["see", "[1]", "don't", "3", "14"]),
    ("a\u200bb", ["a\u200bb"]),
]


@pytest.mark.parametrize("text,expected", TOKEN_CASES)
def test_tokens(spark, text, expected):
    rows = W.tokenize(texts(spark, [text]), "text").orderBy("pos").collect()
    assert [r.word for r in rows] == expected
    assert [r.pos for r in rows] == list(range(len(expected)))


def test_lower_case_is_full_unicode_mapping(spark):
    # Dotted capital I gains a combining dot; a capital sigma ending a word
    # becomes final sigma, one inside a word or before 's does not.
    rows = W.standardized(texts(spark, ["İ ΣΟΦΙΑΣ ΣΟΦΙΑΣ's ΣΟΦΙΑΣ-a ß ǅ Ａ"]), "text").collect()
    assert rows[0].clean == "i̇ σοφιας σοφιασ's σοφιας-a ß ǆ ａ"


def test_standardize_keeps_everything_else(spark):
    rows = W.standardized(texts(spark, ["  a---b  [x]/y!  "]), "text").collect()
    assert rows[0].clean == "  a -b   [x]/y!  "


def test_paragraphs_split_like_a_line_reader(spark):
    df = spark.createDataFrame(
        [(1, "one\r\ntwo\rthree\n\nlast\n"), (2, ""), (3, None), (4, "\n"), (5, "a\r\n\r\n"), (6, "tail  \f")],
        "id bigint, text string",
    )
    rows = W.paragraphs(df, "text", ["id"]).orderBy("id", "para_no").collect()
    got = [(r.id, r.para_no, r.text) for r in rows]
    assert got == [
        (1, 0, "one"),
        (1, 1, "two"),
        (1, 2, "three"),
        (1, 3, ""),
        (1, 4, "last"),
        (2, 0, ""),
        (4, 0, ""),
        (5, 0, "a"),
        (5, 1, ""),
        (6, 0, "tail  \f"),
    ]


def test_keyed_lines_split_at_first_tab(spark):
    df = texts(spark, ["k\ta\tb", "notab", "\tv", "", "K \tx"], "line")
    rows = [(r.key, r.text) for r in W.keyed_lines(df, "line").collect()]
    assert rows == [("k", "a\tb"), ("notab", ""), ("", "v"), ("", ""), ("K ", "x")]


def test_term_frequencies_count_within_each_paragraph(spark):
    df = spark.createDataFrame([(1, "b a b c b a"), (2, "b a b c b a"), (3, ""), (4, None)], "id bigint, text string")
    rows = sorted((r.id, r.word, r.tf) for r in W.term_frequencies(df, "text", ["id"]).collect())
    assert rows == [(1, "a", 2), (1, "b", 3), (1, "c", 1), (2, "a", 2), (2, "b", 3), (2, "c", 1)]


def test_paragraph_token_counts_include_empty_paragraphs(spark):
    df = spark.createDataFrame([(1, "a a b"), (2, ""), (3, " .,; ")], "id bigint, text string")
    rows = sorted((r.id, r.tokens, r.distinct_words) for r in W.paragraph_token_counts(df, "text", ["id"]).collect())
    assert rows == [(1, 3, 2), (2, 0, 0), (3, 0, 0)]


def test_row_local_counts_equal_explode_and_group(spark, tables_small):
    """Cross-check the in-row run-length count against a plain explode and group-by."""
    from pyspark.sql import functions as F

    from lexstats.plans.tables import table

    corpus = table(spark, tables_small, "corpus_lines").select("line_id", "text")
    paragraphs = W.paragraphs(corpus, "text", ["line_id"])
    fast = W.term_frequencies(paragraphs, "text", ["line_id", "para_no"])
    slow = (
        W.tokenize(paragraphs, "text", ["line_id", "para_no"])
        .groupBy("line_id", "para_no", "word")
        .agg(F.count(F.lit(1)).alias("tf"))
    )
    assert fast.exceptAll(slow).count() == 0
    assert slow.exceptAll(fast).count() == 0
