"""Finding and removing personal data, in Spark SQL functions only.

Four kinds of identifiers are found by pattern and checked: e-mail addresses,
IP addresses, payment card numbers and phone numbers. Removing them is not
enough when the words around them give the same person away, so the corpus
itself tells which terms do: for an identifier ``e`` that occurs in several
different places and a term ``t`` near it or in the same texts, the share of the
identifier's information that the term discloses is

    PMI(e, t) / IC(e) = 1 + log2 P(e | t) / IC(e),    IC(e) = -log2 P(e)

with probabilities from counts of documents. A term that discloses nearly all of it is
removed from the whole text that holds the identifier, one that discloses much is
generalised to the kind of term it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexstats.llm.scratch import stored

KINDS = ("email", "ip", "card", "phone")
_MAIL = "A-Za-z0-9._%+-"
#: Runs are taken whole and from their start (or from the last match's end), so that long ones take linear time.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_MAIL}]))[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
WORD = r"[\p{L}\p{N}_]++"
#: Characters on each side of an identifier whose whole words count as near it.
REACH = 60
#: Different surroundings in which an identifier and a term must meet before they count.
SUPPORT = 3
GENERALISE_AT, REMOVE_AT = 0.8, 0.9


def _luhn(digits: Column) -> Column:
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    digit = lambda i: F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda s, i: s + F.when(i % 2 == 1, doubled(digit(i))).otherwise(digit(i)))
    return total % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it in its lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _in_blocks(items: Column, build: Callable[[Column], Column]) -> Column:
    """``build`` of the items dealt into about as many blocks as each block has items."""

    def blocks(all_items: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(all_items))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(all_items), size), lambda low: F.slice(all_items, low, size))

    return _let(items, lambda all_items: _let(blocks(all_items), build))


def _with_before(items: Column, value: Callable[[Column], Column], merge: Callable[[Column, Column], Column]) -> Column:
    """``item, before`` for each item: the values of all items before it, merged; 0 for the first.

    Blocks are merged first, so that an array of n items takes n * sqrt(n) steps and not n * n. ``items`` isn't empty.
    """
    fold = lambda numbers, start: F.aggregate(numbers, start, merge)
    first = lambda numbers, count: F.slice(numbers, F.lit(1), count)

    def build(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: fold(F.transform(block, value), F.lit(0)))
        inside = lambda block, start: _let(F.transform(block, value), lambda numbers: F.transform(block, lambda item, i: F.struct(item.alias("item"), fold(first(numbers, i), start).alias("before"))))
        return _let(totals, lambda sums: F.flatten(F.transform(blocks, lambda block, k: _let(fold(first(sums, k), F.lit(0)), lambda start: inside(block, start)))))

    return _in_blocks(items, build)


def located(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` in order, as ``start, end, value`` in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = lambda values: F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(values)), values, lambda gap, value: F.struct(F.length(gap).alias("gap"), F.length(value).alias("size"), value.alias("value")))

    def place(step: Column) -> Column:
        start = step["before"] + step["item"]["gap"]
        return F.struct(start.alias("start"), (start + step["item"]["size"]).alias("end"), step["item"]["value"].alias("value"))

    placed = lambda values: F.transform(_with_before(steps(values), lambda s: s["gap"] + s["size"], lambda a, b: a + b), place)
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return _let(found, lambda values: F.when(F.size(values) > 0, placed(values)).otherwise(none))


def _of_kind(text: Column, number: int) -> Column:
    kind = KINDS[number]
    valid = F.filter(located(text, PATTERNS[kind]), lambda x: _valid(kind, x["value"]))
    return F.transform(valid, lambda x: F.struct(F.lit(number).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value")))


def identifiers(text: Column) -> Column:
    """The valid identifiers of a text: ``kind`` (number in ``KINDS``), ``start, end, value``, by kind and place."""
    return F.concat(*[_of_kind(text, number) for number in range(len(KINDS))])


def _words(text: Column) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def _windows(text: Column, spans: Column) -> Column:
    """``s, left, right`` for each span: the text on both sides, one character more than ``REACH`` where there is as much."""

    def build(blocks: Column) -> Column:
        # Each block of spans works on its own stretch of the text, so that no span counts from the text's start.
        def windows(block: Column) -> Column:
            low = F.greatest(F.get(block, F.lit(0))["start"] - REACH - 1, F.lit(0))
            high = F.array_max(F.transform(block, lambda s: s["end"])) + REACH + 1
            stretch = F.struct(low.alias("low"), F.substring(text, low + 1, high - low).alias("text"))

            def window(s: Column, part: Column) -> Column:
                left = F.greatest(s["start"] - REACH - 1, F.lit(0))
                return F.struct(
                    s.alias("s"),
                    F.substring(part["text"], left - part["low"] + 1, s["start"] - left).alias("left"),
                    F.substring(part["text"], s["end"] - part["low"] + 1, F.lit(REACH + 1)).alias("right"),
                )

            return _let(stretch, lambda part: F.transform(block, lambda s: window(s, part)))

        return F.flatten(F.transform(blocks, windows))

    return _in_blocks(F.array_sort(spans, lambda a, b: a["start"] - b["start"]), build)


def _surroundings(found: DataFrame) -> DataFrame:
    """``text_key, entity, place, around``: the text on both sides of each identifier, without cut words."""
    one = found.select("text_key", F.explode(_windows(F.col("text"), F.col("spans"))).alias("w")).select("text_key", "w.*")
    entity = F.concat_ws(":", F.col("s.kind"), F.when(F.col("s.kind") == 0, F.lower("s.value")).otherwise(F.regexp_replace("s.value", "[^0-9.]", "")))
    # One more character tells whether the window cuts a word; it goes with what it cuts.
    left = F.when(F.length("left") > REACH, F.regexp_replace("left", rf"(?s)\A(?:{WORD}|.)", "")).otherwise(F.col("left"))
    right = F.when(F.length("right") > REACH, F.regexp_replace("right", rf"(?s)(?:{WORD}|.)\z", "")).otherwise(F.col("right"))
    near = one.select("text_key", entity.alias("entity"), F.xxhash64(left, right).alias("place"), F.concat_ws(" ", left, right).alias("around"))
    # A text that repeats an identifier is one place, or its common words would seem to disclose it.
    return near.withColumn("place", F.min("place").over(Window.partitionBy("text_key", "entity")))


def _met(found: DataFrame, near: DataFrame, support: int) -> DataFrame:
    """``text_key, entity, place, term`` for all words of the texts that hold an identifier found in ``support`` places.

    Each text counts as one of the identifier's places, and texts that share it as the same one.
    """
    often = near.groupBy("entity").agg(F.countDistinct("place").alias("places")).where(F.col("places") >= support)
    held = near.groupBy("text_key", "entity").agg(F.min("place").alias("place")).join(often.select("entity"), "entity")
    return held.join(found, "text_key").select("text_key", "entity", "place", F.explode(_words(F.col("text"))).alias("term"))


def _places(texts: DataFrame) -> DataFrame:
    """``text_key, term, start, end, value`` of every word; places add up over rows, so that long texts take linear time."""
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    split = texts.select("text_key", words.alias("value"), F.slice(F.split("text", WORD, -1), 1, F.size(words)).alias("gap"))
    each = split.select("text_key", F.posexplode(F.arrays_zip("value", "gap")).alias("at", "w")).select("text_key", "at", "w.*")
    end = F.sum(F.length("gap") + F.length("value")).over(Window.partitionBy("text_key").orderBy("at")).cast("int")
    return each.withColumn("end", end).select("text_key", F.lower("value").alias("term"), (F.col("end") - F.length("value")).alias("start"), "end", "value")


def disclosing_terms(texts: DataFrame, near: DataFrame, met: DataFrame, support: int = SUPPORT, generalise_at: float = GENERALISE_AT) -> DataFrame:
    """``entity, term, disclosed`` of the terms that disclose at least ``generalise_at`` of an identifier.

    They meet beside the identifier or anywhere in its texts, whichever is more often. Both are
    counted by different surroundings, so that copies of a text prove nothing.
    """
    beside = near.select("entity", "place", F.explode(_words(F.col("around"))).alias("term"), F.lit(True).alias("beside"))
    pairs = beside.unionByName(met.select("entity", "place", "term", F.lit(False).alias("beside"))).distinct()
    together = pairs.groupBy("entity", "term").agg(F.greatest(F.count_if("beside"), F.count_if(~F.col("beside"))).alias("both")).where(F.col("both") >= support)
    entities = near.groupBy("entity").agg(F.countDistinct("place").alias("places"))
    words = texts.select(F.explode(_words(F.col("text"))).alias("term"))
    held = words.groupBy("term").agg(F.count(F.lit(1)).alias("documents"))
    total = texts.agg(F.count(F.lit(1)).alias("total"))
    counted = together.join(entities, "entity").join(held, "term").crossJoin(F.broadcast(total))  # one row
    information = -F.log2(F.least(F.col("places") / F.col("total"), F.lit(0.5)))
    disclosed = 1 + F.log2(F.least(F.col("both") / F.col("documents"), F.lit(1.0))) / information
    return counted.select("entity", "term", disclosed.alias("disclosed")).where(F.col("disclosed") >= generalise_at)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: int = SUPPORT) -> DataFrame:
    """One row per document: ``doc_id, text_key, spans, terms``.

    ``spans`` are the identifiers (``kind, start, end, value``; places in code
    points, end exclusive) and ``terms`` the terms of the text that disclose them
    (``start, end, value, disclosed``). ``text_key`` is a hash of the text.
    Null and empty texts have neither. Rows repeating an id and a text give
    equal rows; an empty table gives none.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    found = rows.select("doc_id", "text_key", "text", identifiers(F.col("text")).alias("spans"))
    holders = stored(found.select("doc_id", "text_key", F.when(F.size("spans") > 0, F.col("text")).alias("text"), "spans"), "identifiers")
    near = stored(_surroundings(holders.where(F.size("spans") > 0)), "surroundings")
    once = holders.where(F.size("spans") > 0).select("text_key", "text").dropDuplicates(["text_key"])
    met = stored(_met(once, near, support), "words-met")
    telling = met.join(disclosing_terms(rows, near, met, support), ["entity", "term"])
    telling = stored(telling.groupBy("text_key", "term").agg(F.max("disclosed").alias("disclosed")), "disclosing-terms")
    placed = _places(once.join(telling.select("text_key").distinct(), "text_key")).join(telling, ["text_key", "term"])
    terms = stored(placed.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("start", "end", "value", "disclosed"))).alias("terms")), "terms")
    # A term that lies inside another identifier is covered by it.
    outside = F.filter("terms", lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    none = F.array().cast("array<struct<start:int,end:int,value:string,disclosed:double>>")
    return holders.select("doc_id", "text_key", "spans").join(terms, "text_key", "left").select("doc_id", "text_key", "spans", F.coalesce(outside, none).alias("terms"))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: int = SUPPORT, remove_at: float = REMOVE_AT) -> DataFrame:
    """The documents with personal data taken out of their texts; all columns and rows stay.

    An identifier becomes ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``
    (overlapping ones the first of them), a term that discloses at least
    ``remove_at`` of one goes, and a lesser one becomes ``[NUMBER]``,
    ``[NAME]`` (upper-case start) or ``[TERM]``. Other texts stay as they are, null included.
    """
    found = find_personal_data(docs, id_col, text_col, support).where((F.size("spans") > 0) | (F.size("terms") > 0)).dropDuplicates(["doc_id", "text_key"])
    labels = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    cuts = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.element_at(labels, s["kind"] + 1).alias("label")))
    broader = lambda t: F.when(t["disclosed"] >= remove_at, "").when(t["value"].rlike("^[0-9]+$"), "[NUMBER]").when(t["value"].rlike(r"^\p{Lu}"), "[NAME]").otherwise("[TERM]")
    more = F.transform("terms", lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), broader(t).alias("label")))
    found = found.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), F.sort_array(F.concat(cuts, more)).alias("__cuts"))
    text = F.col(text_col)
    # A cut that begins inside an earlier one is part of it.
    kept = F.filter(_with_before(F.col("__cuts"), lambda c: c["end"], lambda a, b: F.greatest(a, b)), lambda c: c["item"]["start"] >= c["before"])

    def cut_out(blocks: Column) -> Column:
        # Each block of cuts works on its own stretch of the text, so that no cut counts from the text's start.
        def block_text(block: Column) -> Column:
            low = F.get(block, F.lit(0))["before"]
            stretch = F.substring(text, low + 1, F.element_at(block, -1)["item"]["start"] - low)
            return _let(F.struct(low.alias("low"), stretch.alias("text")), lambda s: F.array_join(F.transform(block, lambda c: F.concat(F.substring(s["text"], c["before"] - s["low"] + 1, c["item"]["start"] - c["before"]), c["item"]["label"])), ""))

        return F.array_join(F.transform(blocks, block_text), "")

    rest = F.substring(text, F.array_max(F.transform("__cuts", lambda c: c["end"])) + 1, F.length(text))
    clean = F.concat(_in_blocks(kept, cut_out), rest)
    joined = docs.withColumn("__text_key", F.xxhash64(F.coalesce(text, F.lit("")))).join(found, (F.col(id_col) == F.col("__id")) & (F.col("__text_key") == F.col("__key")), "left")
    return joined.withColumn(text_col, F.when(F.col("__cuts").isNull(), text).otherwise(clean)).drop("__text_key", *found.columns)
