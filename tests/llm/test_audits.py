"""Filter audit, source divergence and repeated passages against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from lexstats.llm import filter_audit, repeated_passages, source_divergence

WORDS = [f"w{i}" for i in range(300)] + ["Éa", "ÀB", "x-y", "A1b", "straße", "語"]
SCHEMA = "doc_id long, text string, lang string, source string, part string, paths string, start int, spans string, count int"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    sentence = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    passage, other = sentence(70), sentence(55)
    mixed = [f"{sentence(rng.randrange(60))} {passage[rng.randrange(40):]} {sentence(rng.randrange(60))}" for _ in range(12)]
    crossed = [f"{passage} {other}", f"{other}\t{passage}", f"{other}\n\n{other} {passage} {passage}", " ".join(passage.split()[:49]), " ".join(passage.split()[5:55])]
    same = "a " * 120
    return [None, "", " \n\t ", "one", *crossed, *mixed, same, same + "b", "b " + same, "SHOUT " * 60, sentence(30) + " $5", passage, passage, sentence(4000), sentence(40) + "\x0b" + passage + "\x0c tail", *[sentence(25) for _ in range(30)]]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(6)
    texts = _texts()
    ids = rng.sample(range(1000), len(texts))
    return [(i, t, rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None]), "p", "q", 1, "r", 2) for i, t in zip(ids, texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Documents with null, empty, very long and repeated texts, and columns named as the operators name theirs."""
    return spark.createDataFrame(rows, SCHEMA)


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("length", [50, 12, 3])
def test_repeated_passages(docs, rows, length):
    first: dict[tuple, int] = {}
    for i, text, *_ in rows:
        w = _words(text)
        for at in range(len(w) - length + 1):
            run = tuple(w[at : at + length])
            first[run] = min(first.get(run, i), i)
    want = {}
    for i, text, *_ in rows:
        w = _words(text)
        gone = {k for at in range(len(w) - length + 1) if first[tuple(w[at : at + length])] < i for k in range(at, at + length)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = repeated_passages.remove_repeated_passages(docs, length=length).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == want
    assert any(removed for _, removed, _ in want.values())


def test_repeated_passages_of_an_empty_table(spark):
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def _fails(text: str, copied: bool) -> set[str]:
    w = _words(text)
    capitals = sum("A" <= c <= "Z" for c in text)
    found = {"A": len(w) < 50, "B": 100 * len(set(w)) < 65 * len(w), "C": 100 * capitals > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": copied}
    return {k for k, v in found.items() if v}


def test_filter_audit(spark, docs, rows):
    labels = [(i, i % 2, i % 3 == 0 and 1 or None) for i, *_ in rows if i % 5]
    first = {}
    for i, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", i), i)
    parts = defaultdict(list)
    known = {i: (q, t) for i, q, t in labels}
    for i, text, _, source, *_ in rows:
        parts[source or ""].append((_fails(text or "", first[text or ""] < i), *known.get(i, (0, 0))))
    want = {}
    for part, members in parts.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, letter in enumerate(order, 1):
                gone, left = [m for m in left if letter in m[0]], [m for m in left if letter not in m[0]]
                failing = sum(letter in m[0] for m in members)
                alone = sum(m[0] == {letter} for m in members)
                want[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), alone, sum(m[1] == 1 for m in gone), sum(m[2] == 1 for m in gone)]
                shapley[letter] += len(gone)
        for (p, order, step), figures in want.items():
            if p == part:
                figures.append(shapley[order[step - 1]])
    frame = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(docs, frame).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == want and len(got) == len(want) == 600 * len(parts)
    assert filter_audit.audit_filters(spark.createDataFrame([], SCHEMA), frame).count() == 0


def _divergence(rows, min_docs: int, top: int) -> set[tuple]:
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = Counter(term.findall((text or "").translate(lower)))
        counts[lang or "", source or ""].update(found)
        holding[lang or ""].update(found.keys())
    out = set()
    for lang, docs in holding.items():
        kept = [t for t, n in docs.items() if n >= min_docs]
        own = {s: c for (g, s), c in counts.items() if g == lang}
        shares = {}
        for name, c in [*own.items(), (None, sum(own.values(), Counter()))]:
            total = sum(c[t] for t in kept)
            shares[name] = {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}
        for source in own:
            pairs = [(o, sum(abs(shares[source][t] - shares[o][t]) for t in kept)) for o in own if o != source]
            terms = [(t, shares[source][t] - shares[None][t]) for t in kept if own[source][t] and shares[source][t] > shares[None][t]]
            for part, found, most in [("pair", pairs, None), ("term", terms, top)]:
                ranked = sorted(found, key=lambda f: (-f[1], f[0].encode()))[:most]
                out |= {(lang, source, part, item, value, k) for k, (item, value) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("min_docs, top, block", [(2, 50, 1024), (5, 7, 10), (1000, 50, 1024)])
def test_source_divergence(docs, rows, min_docs, top, block, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK", block)
    got = source_divergence.source_divergence(docs, min_docs, top).collect()
    assert {tuple(r) for r in got} == _divergence(rows, min_docs, top) and len(set(got)) == len(got)


def test_source_divergence_of_an_empty_table(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_source_divergence_reads_every_text_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(text):
        read.add(1)
        return text

    text = seen.asNondeterministic()(F.concat(F.lit("Ähre WORD-a"), "id")).alias("text")
    docs = spark.range(40).select("id", text, F.lit("de").alias("lang"), F.concat(F.lit("s"), F.col("id") % 2).alias("source"))
    groups, counts = source_divergence.term_counts(docs)
    assert {tuple(r) for r in groups.collect()} == {("de", "s0", 60), ("de", "s1", 60)}
    assert {(r.source, r.term, r["count"]) for r in counts.collect()} == {(s, t, 20) for s in ("s0", "s1") for t in ("Ähre", "word", "a")}
    assert read.value == 40
