"""Finding credentials in text, in Spark SQL functions and Spark ML.

Long strings of letters and digits are candidates, and so is whatever follows
an assignment or a word such as "password"; most are harmless (checksums, ids,
paths, plain words). A random forest tells them apart by their length, changes
between kinds of characters, how much of them consists of the corpus's own
words, path marks, and the words beside them. It learns from findings that
were labelled before.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexstats.llm.privacy import located
from lexstats.llm.scratch import stored, texts

#: What a value follows: an assignment, or a word that announces one.
_LEAD = r"""(?:[=:]>?[ \t]{0,3}["'`]?(?:(?i:bearer|basic)[ \t])?|\b(?i:bearer|password|passwd|pwd|secret|token|key|credential|private)[ \t](?:is[ \t])?(?![=:]))"""
_VALUE = r"""[^\s"'`<>,;()\[\]{}=:][^\s"'`<>,;()\[\]{}]{4,}(?<![.:?])"""
_RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
CANDIDATE = rf"{_LEAD}{_VALUE}|{_RUN}"
NEAR = 32
#: Documents that a word must occur in to count as one of the corpus's words.
KNOWN_IN = 3
_SECRET_WORDS = r"(?i)(?:key|token|secret|passw|pwd|auth|credential|bearer|private)"
_HARMLESS_WORDS = r"(?i)(?:sha|md5|crc|hash|digest|checksum|commit|revision|uuid|version|build|path|file|http|base64|image|date)"
FEATURES = ["length", "digits", "upper", "changes", "hex_only", "covered", "slashes", "dots", "marks", "distinct", "uuid", "extension", "secret_word", "names_secret", "harmless_word", "assigned"]


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, start, end, value, before, after`` of every candidate; places in code points."""
    found = texts(docs, id_col, text_col).select("doc_id", "text", F.explode(located(F.col("text"), CANDIDATE)).alias("s"))
    value = F.regexp_replace("s.value", rf"\A{_LEAD}(?={_VALUE}\z)", "")
    found = found.select("doc_id", "text", F.struct((F.col("s.end") - F.length(value)).alias("start"), "s.end", value.alias("value")).alias("s"))
    low = F.greatest(F.col("s.start") - NEAR, F.lit(0))
    before = F.substring("text", low + 1, F.col("s.start") - low)
    return found.select("doc_id", "s.start", "s.end", "s.value", before.alias("before"), F.substring("text", F.col("s.end") + 1, F.lit(NEAR)).alias("after"))


def known_words(docs: DataFrame, text_col: str = "text", least: int = KNOWN_IN) -> DataFrame:
    """``word`` for the runs of three letters or more found in at least ``least`` documents."""
    runs = F.array_distinct(F.regexp_extract_all(F.lower(F.col(text_col)), F.lit("[a-z]{3,}"), F.lit(0)))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select("word")


def features(findings: DataFrame, words: DataFrame) -> DataFrame:
    """Adds ``FEATURES`` to findings ``value, before, after``; equal values share their word coverage."""
    value = F.col("value")
    runs = findings.select("value").distinct().select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word"))
    # Stored, so that the join can split a value that very many documents hold.
    covered = stored(runs.join(words, "word").groupBy("value").agg(F.sum(F.length("word")).alias("letters")), "word-coverage")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / F.length(value)
    yes = lambda condition: condition.cast("double")
    return findings.join(covered, "value", "left").withColumns(
        {
            "length": F.length(value).cast("double"),
            "digits": share("[0-9]"),
            "upper": share("[A-Z]"),
            "changes": share("(?<=[0-9])(?=[^0-9])|(?<=[^0-9])(?=[0-9])|(?<=[a-z])(?=[A-Z])"),
            "hex_only": yes(value.rlike("^[0-9a-fA-F]+$")),
            "covered": F.coalesce(F.col("letters") / F.length(value), F.lit(0.0)),
            "slashes": share("[/]"),
            "dots": share("[.]"),
            "marks": share("[^A-Za-z0-9/.]"),
            "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.least(F.length(value), F.lit(64)),
            "uuid": yes(value.rlike("^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$")),
            "extension": yes(F.concat(value, F.substring("after", 1, 5)).rlike(r"[.][a-z]{2,4}([^A-Za-z0-9].*)?$")),
            "secret_word": yes(F.col("before").rlike(_SECRET_WORDS)),
            "names_secret": yes(value.rlike(_SECRET_WORDS)),
            "harmless_word": yes(F.col("before").rlike(_HARMLESS_WORDS)),
            "assigned": yes(F.col("before").rlike(r"[=:]\s*[\"']?$")),
        }
    ).drop("letters")


def _assembled(findings: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(findings)


def train(labelled: DataFrame, words: DataFrame, trees: int = 60, depth: int = 9) -> RandomForestClassificationModel:
    """Fit the forest to findings ``value, before, after, label`` (1 for a secret, 0 for a false alarm)."""
    rows = features(labelled, words).withColumn("label", F.col("label").cast("double"))
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11).fit(_assembled(rows))


def find_secrets(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """``doc_id, start, end, score`` of the candidates that are secrets with a chance of at least ``least``.

    Null and empty texts have none; rows repeating an id and a text repeat
    their findings; an empty table gives no rows.
    """
    words = stored(known_words(docs, text_col), "known-words")
    model = train(labelled, words)
    found = stored(candidates(docs, id_col, text_col), "secret-candidates")
    scored = model.transform(_assembled(features(found, words)))
    chance: Column = vector_to_array("probability")[1]
    return scored.select("doc_id", "start", "end", chance.alias("score")).where(F.col("score") >= least)
