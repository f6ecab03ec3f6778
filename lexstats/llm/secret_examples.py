"""Findings to train the secret scan with where nobody has labelled any.

Every kind is a form that credentials or harmless strings take in real text.
Their random parts are digests of the documents, their plain words come from
the documents themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Findings at most, about.
FINDINGS = 8000


def _pick(turn: Column, *values: str) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(turn, F.lit(len(values))) + 1).cast("int"))


def _kinds() -> dict[str, tuple[int, Callable[[Column], Column], tuple[str, ...]]]:
    """Label, value and the texts before it of each kind; ``f`` holds the random and plain parts of a finding."""
    part = lambda text, start, size: F.substring(text, start, size)
    join = lambda *parts: F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])
    length = lambda f, least, most: (F.pmod(f["turn"], F.lit(most - least + 1)) + least).cast("int")
    named = ("token = ", 'api_key = "', "secret: ", "auth_token=", "private key: ", "client_secret = '")
    typed = ("password = ", "password: ", 'passwd="', "pwd=", "the password is ", "PASSWORD=")
    plain = ("the ", "see ", "", "and then ", "with ")
    return {
        "mixed token": (1, lambda f: F.substring(f["mixed"], F.lit(1), length(f, 18, 44)), (*named, "Bearer ")),
        "bare mixed token": (1, lambda f: part(f["mixed"], 1, 40), plain),
        "hex token": (1, lambda f: F.substring(f["hex"], F.lit(1), F.element_at(F.array(F.lit(32), F.lit(40), F.lit(64)), length(f, 1, 3))), named),
        "access key": (1, lambda f: join("AKIA", F.upper(part(f["letters"], 1, 16))), (*plain, "access_key = ")),
        "prefixed token": (1, lambda f: join(_pick(f["turn"], "ghp_", "sk_live_", "xoxb-", "glpat-"), part(f["mixed"], 5, 32)), (*plain, *named)),
        "letters only": (1, lambda f: F.substring(f["letters"], F.lit(3), length(f, 14, 36)), named),
        "dotted token": (1, lambda f: join("eyJ", part(f["mixed"], 1, 17), ".", part(f["mixed"], 20, 24), ".", part(f["mixed"], 44, 20)), ("Bearer ", "token = ", "Authorization: Bearer ", "jwt: ")),
        "password": (1, lambda f: F.substring(join(part(f["mixed"], 1, 4), _pick(f["turn"], "!", "#", "$", "-", "%"), part(f["mixed"], 8, 9)), F.lit(1), length(f, 8, 14)), typed),
        "word password": (1, lambda f: join(F.initcap(part(f["joined"], 1, 7)), part(f["numbers"], 1, 3), _pick(f["turn"], "!", "", "#")), typed),
        "checksum": (0, lambda f: F.substring(f["hex"], F.lit(1), F.element_at(F.array(F.lit(32), F.lit(40), F.lit(64)), length(f, 1, 3))), ("sha256 ", "checksum: ", "md5 = ", "digest ", "hash: ")),
        "commit": (0, lambda f: part(f["hex"], 1, 40), ("commit ", "revision ", "Merge commit ", "reverts commit ", "at version ")),
        "bare hash": (0, lambda f: part(f["hex"], 20, 40), plain),
        "long number": (0, lambda f: F.substring(f["numbers"], F.lit(1), length(f, 12, 40)), (*plain, "id=", "order: ", "number ")),
        "uuid": (0, lambda f: F.concat_ws("-", part(f["hex"], 1, 8), part(f["hex"], 9, 4), part(f["hex"], 13, 4), part(f["hex"], 17, 4), part(f["hex"], 21, 12)), (*plain, "id: ", "uuid=", "request ")),
        "file name": (0, lambda f: join(F.coalesce(part(f["words"], 1, 14), F.lit("file")), "_", part(f["numbers"], 1, 8), _pick(f["turn"], ".png", ".jpg", ".txt", ".json", "")), (*plain, "file: ", "image = ", "img/")),
        "path": (0, lambda f: join("/", _pick(f["turn"], "usr", "home", "data", "static"), "/", F.replace(f["words"], F.lit("_"), F.lit("/")), "/", part(f["numbers"], 1, 4)), (*plain, "path = ", "https:", "url: ")),
        "embedded image": (0, lambda f: join(_pick(f["turn"], "iVBORw0KGgo", "/9j/4AAQ", "R0lGODlh"), F.repeat(part(f["mixed"], 1, 60), length(f, 1, 5))), ("data:image/png;base64,", "data:image/jpeg;base64,", "src=data:image/gif;base64,")),
        "plain word": (0, lambda f: F.substring(f["joined"], F.lit(1), length(f, 6, 12)), ("key ", "password ", "secret ", "token ", "note: ", "private ")),
        "identifier name": (0, lambda f: f["words"], ("key = ", "token: ", "name = ", *plain)),
        "date": (0, lambda f: join("2026-", part(f["numbers"], 1, 2), "-", part(f["numbers"], 3, 2), "T10:", part(f["numbers"], 5, 2)), ("date: ", "created = ", "at: ")),
    }


KINDS = tuple(_kinds())


def example_findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", findings: int = FINDINGS) -> DataFrame:
    """``kind, value, before, after, label`` (1 for a secret) of about ``findings`` made-up findings, or of one for each kind and document."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    each = max(1, findings // len(KINDS))
    step = -(-texts.count() // each) or 1
    some = texts.where(F.pmod(F.xxhash64("id"), F.lit(step)) == 0).select("text", F.posexplode(F.array(*[F.lit(k) for k in KINDS])).alias("number", "kind"), "id")
    seed = F.concat_ws(":", "id", "kind")
    some = some.select("kind", "text", F.xxhash64(seed).alias("turn"), F.concat(F.sha2(seed, 512), F.sha2(F.concat(seed, F.lit("+")), 512)).alias("hex"))
    words = F.array_join(F.slice(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{3,9}"), F.lit(0)), 1, 3), "_")
    words = F.when(words == "", "some_plain_words").otherwise(words)
    mixed = F.regexp_replace(F.base64(F.unhex("hex")), "[+/=\\s]", "")
    f = F.struct(
        F.shiftright("turn", 9).alias("turn"),
        "hex",
        mixed.alias("mixed"),
        F.regexp_replace(mixed, "[0-9]", "").alias("letters"),
        F.translate("hex", "abcdef", "172839").alias("numbers"),
        words.alias("words"),
        F.rpad(F.replace(words, F.lit("_"), F.lit("")), 12, "plainly").alias("joined"),
    )
    made = some.select("kind", "turn", f.alias("f"))
    finding = F.lit(None)
    for kind, (label, value, before) in _kinds().items():
        finding = F.when(F.col("kind") == kind, F.struct(value(F.col("f")).alias("value"), _pick(F.shiftright("turn", 23), *before).alias("before"), F.lit(label).alias("label"))).otherwise(finding)
    return made.select("kind", finding.alias("x")).select("kind", "x.value", "x.before", F.lit(" ").alias("after"), "x.label")
