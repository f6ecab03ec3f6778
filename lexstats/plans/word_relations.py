"""What words tell about each other and about their lines: misspellings, associations, and missing collections.

Each job counts words in one pass over the text and stores the counts in the
shared work folder; the comparisons start from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexstats.functions.text import words as words_of
from lexstats.operators import words as W
from lexstats.plans.corpus import CORPUS
from lexstats.plans.tables import text_table
from lexstats.plans.word_patterns import _kept, _share_of_surprise

#: Words up to this length meet by their text without one character, longer ones by their halves.
SHORT_WORD = 64
#: Associated words listed for each word.
ASSOCIATED = 10
#: Word pairs that a task counts at a time, about so many.
_PAIRS = 1 << 22


def _edit_keys(word: Column) -> Column:
    """Hashes of which two words share at least one if they are one edit apart.

    One edit leaves a word that equals the other, or equals it once each lacks
    one character. Long words would have many such texts of great length.
    There, the halves serve: one of them is untouched by the edit. A word may
    be the shorter or the longer of a pair, so it is halved for both lengths.
    """
    size = F.length(word)
    without = F.transform(F.sequence(F.lit(1), size), lambda i: F.xxhash64(F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, size))))
    short = F.array_append(without, F.xxhash64(word))

    def halves(shorter: Column) -> list[Column]:
        half = F.floor(shorter / 2).cast("int")
        rest = shorter - half
        return [F.xxhash64(shorter, F.lit("head"), F.substring(word, F.lit(1), half)), F.xxhash64(shorter, F.lit("tail"), F.substring(word, size - rest + 1, rest))]

    long = F.array(*halves(size), *halves(size - 1))
    none = F.array().cast("array<bigint>")
    return F.array_distinct(F.concat(F.when(size <= SHORT_WORD, short).otherwise(none), F.when(size >= SHORT_WORD, long).otherwise(none)))


def misspellings(counts: DataFrame, least_length: int = 4, times: int = 20) -> DataFrame:
    """``word, para_count, suggestion, suggestion_para_count`` from ``word, para_count``, each word once.

    A word is a likely misspelling of one that is a single inserted, deleted or
    replaced character away and at least ``times`` as frequent. The most
    frequent such word is suggested, on a tie the first by its bytes.
    """
    long_enough = counts.where(F.length("word") >= least_length)
    keyed = long_enough.select("word", "para_count", F.explode(_edit_keys(F.col("word"))).alias("key"))
    usual = keyed.where(F.col("para_count") >= times).select("key", F.col("word").alias("other"), F.col("para_count").alias("other_count"))
    pairs = keyed.join(usual, "key").where((F.col("other_count") >= times * F.col("para_count")) & (F.levenshtein("word", "other", 1) == 1))
    # The largest count first, then the smallest word.
    best = F.min(F.struct((-F.col("other_count")).alias("less"), "other"))
    found = pairs.groupBy("word", "para_count").agg(best.alias("best"))
    return found.select("word", "para_count", F.col("best.other").alias("suggestion"), (-F.col("best.less")).alias("suggestion_para_count"))


def likely_misspellings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rare words one keystroke away from a much more common word, to find typing and scanning errors."""
    paragraphs = W.paragraphs(text_table(spark, tables_dir, CORPUS, "text"), "text", position=None)
    counts = W.term_frequencies(paragraphs, "text").groupBy("word").agg(F.count(F.lit(1)).alias("para_count"))
    return misspellings(_kept(counts, "word-counts"))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``a, b, both``: how many of some lists ``ids`` hold both numbers, ``a`` before ``b``; a pair may come in several rows."""
    waiting, size = [], 0

    def counted() -> pa.RecordBatch:
        pair, both = np.unique(np.concatenate(waiting), return_counts=True)
        return pa.record_batch([pa.array((pair >> 32).astype(np.int32)), pa.array((pair & 0xFFFFFFFF).astype(np.int32)), pa.array(both, pa.int64())], names=["a", "b", "both"])

    for batch in batches:
        held = pc.list_value_length(batch.column("ids")).to_numpy()
        ids = batch.column("ids").flatten().to_numpy().astype(np.int64)
        # Each number is paired with those after it in its own list.
        after = np.repeat(np.cumsum(held), held) - np.arange(len(ids)) - 1
        steps, low = np.cumsum(after), 0
        while low < len(ids):
            high = max(low + 1, int(np.searchsorted(steps, steps[low] + _PAIRS)))
            n = after[low:high]
            second = np.repeat(np.arange(low, high) + 1 - np.cumsum(n) + n, n) + np.arange(n.sum())
            waiting.append(np.repeat(ids[low:high], n) << 32 | ids[second])
            size, low = size + len(second), high
            if size >= _PAIRS:
                yield counted()
                waiting, size = [], 0
    if size:
        yield counted()


def word_associations_job(spark: SparkSession, tables_dir: str, top: int = ASSOCIATED) -> DataFrame:
    """``word, rank, other_word, para_count, score``: the words that share a common word's paragraphs far more often than chance.

    Common words stand in at least 10 paragraphs and in one of a thousand, so
    there are at most a thousand times as many as a paragraph has distinct
    words on average, however large the corpus. Only they are paired.
    """
    paragraphs = W.paragraphs(text_table(spark, tables_dir, CORPUS, "text"), "text", position=None)
    # Stored, so that paragraphs keep their numbers when a task is repeated.
    terms = _kept(paragraphs.select(F.monotonically_increasing_id().alias("para"), F.array_distinct(words_of("text")).alias("words")), "paragraph-words")
    total = terms.count()
    held = terms.select("para", F.explode("words").alias("word"))
    counts = held.groupBy("word").agg(F.count(F.lit(1)).alias("held")).where((F.col("held") >= 10) & (F.col("held") * 1000 >= total))
    common = _kept(counts.select((F.row_number().over(Window.orderBy("word")) - 1).alias("id"), "word", "held"), "common-words")

    listed = held.join(F.broadcast(common.select("id", "word")), "word").groupBy("para").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    # Counted in tasks first: a row for every pair of every paragraph would be hundreds of times the text.
    pairs = listed.select("ids").mapInArrow(_count_pairs, "a int, b int, both long")
    together = _kept(pairs.groupBy("a", "b").agg(F.sum("both").alias("both")), "word-pairs")

    both_ways = together.union(together.select("b", "a", "both"))
    one = F.broadcast(common.select(F.col("id").alias("a"), "word", F.col("held").alias("first")))
    two = F.broadcast(common.select(F.col("id").alias("b"), F.col("word").alias("other_word"), F.col("held").alias("second")))
    met = both_ways.join(one, "a").join(two, "b").withColumn("total", F.lit(total).cast("bigint"))
    both, first, second, every = (F.col(c) for c in ("both", "first", "second", "total"))
    wide = lambda c: c.cast("decimal(19,0)")
    score = 2 * (
        _share_of_surprise(both, first, second, every)
        + _share_of_surprise(first - both, first, every - second, every)
        + _share_of_surprise(second - both, every - first, second, every)
        + _share_of_surprise(every - first - second + both, every - first, every - second, every)
    )
    scored = met.where(wide(both) * wide(every) > wide(first) * wide(second)).withColumn("score", score)
    rank = F.row_number().over(Window.partitionBy("word").orderBy(F.desc("score"), "other_word"))
    best = scored.withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= top)
    return best.select("word", "rank", "other_word", both.alias("para_count"), "score")


def missing_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, likely_corpus, probability`` of every line without a collection, told by its words.

    A naive Bayes model with counts plus one learns from the lines that have a
    collection. Words that none of them holds say nothing. On equal scores the
    first collection by its bytes is taken; without examples there are no rows.
    """
    lines = text_table(spark, tables_dir, CORPUS, "line_id", "corpus", "text")
    examples = W.paragraphs(lines.where(F.col("corpus").isNotNull()), "text", ["corpus"], position=None)
    # The row without a word counts the collection's paragraphs.
    counted = W.marked_term_frequencies(examples, "text", ["corpus"]).groupBy("corpus", "word").agg(F.count(F.lit(1)).alias("paras"), F.sum("tf").alias("times"))
    counted = _kept(counted, "corpus-words")
    known = F.col("word").isNotNull()
    vocabulary = counted.agg(F.count_distinct("word").alias("v")).scalar()
    sizes = counted.groupBy("corpus").agg(F.sum(F.when(~known, F.col("paras"))).alias("n"), F.sum("times").alias("words"))
    sizes = sizes.withColumns({"v": vocabulary, "all": F.sum("n").over(Window.partitionBy(F.lit(1)))})  # a row for each collection
    # Relative to the vocabulary, which changes all scores of a line alike: small sums lose no digits.
    prior = F.struct("corpus", F.ln(F.col("n") / F.col("all")).alias("share"), F.ln((F.col("words") + F.col("v")) / F.greatest("v", F.lit(1))).alias("per_word"))
    priors = _kept(sizes.agg(F.sort_array(F.collect_list(prior)).alias("priors")).where(F.size("priors") > 0), "corpus-priors")

    # Stored, so that lines keep their numbers; ids may repeat.
    asked = _kept(lines.where(F.col("corpus").isNull()).select(F.monotonically_increasing_id().alias("row"), "line_id", "text"), "unplaced-lines")
    tf = _kept(W.term_frequencies(asked, "text", ["row"]), "unplaced-words")
    # A collection's number is its place among the priors; collections without the word add nothing, so only those that have it are listed.
    numbers = priors.select(F.posexplode("priors").alias("number", "prior")).select("number", "prior.corpus")
    weight = F.struct("number", F.ln((F.col("times") + 1).cast("double")).alias("weight"))
    listed = counted.where(known).join(F.broadcast(numbers), "corpus").groupBy("word").agg(F.collect_list(weight).alias("listed"))
    model = _kept(listed.select("word", F.col("listed.number").alias("numbers"), F.col("listed.weight").alias("weights")), "word-weights")
    # A line's words are brought together before their lists are opened: a task then adds up its own lines only, not a part of every line.
    hits = tf.join(model, "word").select("row", "tf", "numbers", "weights").repartition("row")
    # Number -1 counts the words.
    each = F.arrays_zip(F.concat(F.array(F.lit(-1)), "numbers").alias("number"), F.concat(F.array(F.lit(1.0)), "weights").alias("weight"))
    sums = hits.select("row", "tf", F.inline(each).alias("number", "weight")).groupBy("row", "number").agg(F.sum(F.col("tf") * F.col("weight")).alias("sum"))
    found = sums.groupBy("row").agg(
        F.max(F.when(F.col("number") < 0, F.col("sum"))).alias("known"),
        F.map_from_entries(F.collect_list(F.when(F.col("number") >= 0, F.struct("number", "sum")))).alias("sums"),
    )
    rows = asked.select("row", "line_id").join(found, "row", "left").crossJoin(F.broadcast(priors))  # one row
    zero = F.lit(0.0)
    score = lambda p, i: p["share"] - F.coalesce("known", zero) * p["per_word"] + F.coalesce(F.try_element_at("sums", i), zero)
    rows = rows.select("line_id", F.transform("priors", lambda p, i: F.struct(score(p, i).alias("score"), p["corpus"].alias("corpus"))).alias("scores"))
    rows = rows.withColumn("best", F.array_max(F.transform("scores", lambda s: s["score"])))
    # Sums of the same numbers in another order differ in their last digits, which must not decide a tie.
    near = F.filter("scores", lambda s: s["score"] >= F.col("best") - 1e-12 * F.greatest(F.abs("best"), F.lit(1.0)))
    chance = 1 / F.aggregate("scores", zero, lambda total, s: total + F.exp(s["score"] - F.col("best")))
    return rows.select("line_id", F.get(near, F.lit(0))["corpus"].alias("likely_corpus"), chance.alias("probability"))
