"""Language identification by a small convolutional network over bytes, in numpy.

Texts are lower-cased (A-Z) and cut into windows of fixed length. Filters of
two to four bytes pass over every window, each keeps its strongest response
(max pooling), and a softmax layer turns the responses into probabilities of
the languages. A text's probabilities are those of its windows, weighted by
their bytes. Filters act on single bytes, so a filter is a table with a row
for each byte value, and a response is a sum of table rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 10
#: Labelled texts that training takes of each language at most, one stretch of up to PIECE characters from each.
SAMPLE = 1000
PIECE = 400
#: So many times the sample is drawn by a share of the ids' hashes before the exact choice.
SPARE = 3
EPOCHS = 25
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLOCK = 64  # windows at a time, so that responses stay in the cache


@dataclass
class ByteNetwork:
    languages: list[str]
    tables: np.ndarray  # byte offset in the filter x byte value x filter
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter in each window, and its place. Windows have ``max(WIDTHS) - 1`` bytes more than WINDOW."""
        total = self.tables[0][windows[:, :WINDOW]]
        for k in range(1, len(self.tables)):
            total += self.tables[k][windows[:, k : k + WINDOW]]
        return total.max(axis=1), total

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled + self.bias, 0) @ self.output + self.output_bias
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts, the text each belongs to and the bytes it holds. Filters see across window borders."""
    size = np.array([len(t) for t in texts])
    parts = -(-size // WINDOW)
    flat = np.zeros(int(parts.sum()) * WINDOW + max(WIDTHS), np.uint8)
    owner = np.repeat(np.arange(len(texts)), parts)
    at = (np.cumsum(parts) - parts) * WINDOW
    for a, t in zip(at.tolist(), texts):
        flat[a : a + len(t)] = np.frombuffer(t, np.uint8)
    flat = _LOWER[flat]
    view = np.lib.stride_tricks.sliding_window_view(flat, WINDOW + max(WIDTHS) - 1)[: len(owner) * WINDOW : WINDOW]
    place = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    return view, owner, np.minimum(size[owner] - place * WINDOW, WINDOW)


def train(pieces: list[str], labels: list[str], seed: int = 5) -> ByteNetwork:
    """Fit the network by Adam on one window of each piece; a third of the windows are cut short, as short texts are."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    x = np.zeros((len(pieces), WINDOW + max(WIDTHS) - 1), np.uint8)
    for i, piece in enumerate(pieces):
        data = piece.encode()[: WINDOW if i % 3 else int(rng.integers(12, 120))]
        x[i, : len(data)] = np.frombuffer(data, np.uint8)
    x = _LOWER[x]
    n = FILTERS * len(WIDTHS)
    reach = np.repeat(WIDTHS, FILTERS)
    live = (np.arange(max(WIDTHS))[:, None] < reach).astype(np.float32)[:, None, :]
    net = ByteNetwork(languages, (rng.normal(0, 0.3, (max(WIDTHS), 256, n)) * live).astype(np.float32), np.zeros(n, np.float32), rng.normal(0, 0.3, (n, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    net.tables[:, 0] = 0  # the byte that fills up short windows
    weights = [net.tables, net.bias, net.output, net.output_bias]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(x))
        for low in range(0, len(order), 64):
            rows = order[low : low + 64]
            pooled, total = net.responses(x[rows])
            place = total.argmax(axis=1)
            p = net.probabilities(pooled)
            p[np.arange(len(rows)), y[rows]] -= 1
            p /= len(rows)
            hidden = np.maximum(pooled + net.bias, 0)
            back = (p @ net.output.T) * (hidden > 0)
            slopes = [np.zeros_like(net.tables), back.sum(axis=0), hidden.T @ p + 1e-4 * net.output, p.sum(axis=0)]
            for k in range(max(WIDTHS)):
                np.add.at(slopes[0][k], (x[rows[:, None], place + k], np.arange(n)), back)
            slopes[0] *= live
            slopes[0][:, 0] = 0
            step += 1
            for w, m, v, g in zip(weights, first, second, slopes):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return net


def fit(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> ByteNetwork | None:
    """Train on at most ``sample`` labelled texts of each language, chosen by a hash of their id; None without any.

    Of a language with many texts only a share that shrinks with their number
    is drawn, so the rows to choose from stay as few however large the table is.
    """
    text, order = F.col(text_col), F.xxhash64(F.col(id_col))
    start = F.lit(1) + F.pmod(order, F.greatest(F.length(text) - PIECE + 1, F.lit(1))).cast("int")
    share = F.lit(1.0)
    for row in docs.groupBy(F.col(lang_col).alias("lang")).count().where(F.col("lang").isNotNull() & (F.col("count") > SPARE * sample)).collect():
        share = F.when(F.col(lang_col) == row["lang"], F.lit(SPARE * sample / row["count"])).otherwise(share)
    drawn = F.pmod(F.xxhash64(F.lit("drawn"), F.col(id_col)), F.lit(1 << 30)) < share * (1 << 30)
    labelled = docs.where(F.col(lang_col).isNotNull() & drawn & text.rlike(r"\p{L}")).select(F.col(lang_col).alias("lang"), F.substring(text, start, F.lit(PIECE)).alias("piece"), order.alias("turn"))
    chosen = labelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("turn", "piece"))).where(F.col("rank") <= sample)
    rows = chosen.select("lang", "piece", "turn").orderBy("turn", "piece").collect()
    return train([r["piece"] for r in rows], [r["lang"] for r in rows]) if rows else None


def _predict(net: ByteNetwork):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 500):
                batch = whole.slice(low, 500)
                rows = np.flatnonzero(batch.column("__worded").to_numpy(zero_copy_only=False))
                windows, owner, size = windows_of(batch.column("__text").cast(pa.large_binary()).take(pa.array(rows)).to_pylist())
                chance = np.zeros((len(rows), len(net.languages)))
                for at in range(0, len(owner), _BLOCK):
                    p = net.probabilities(net.responses(windows[at : at + _BLOCK])[0])
                    np.add.at(chance, owner[at : at + _BLOCK], p * size[at : at + _BLOCK, None])
                chance /= np.maximum(chance.sum(axis=1, keepdims=True), 1e-12)
                best = chance.argmax(axis=1)
                names, score = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
                names[rows], score[rows] = np.array(net.languages, object)[best], chance[np.arange(len(rows)), best].clip(0, 1)
                kept = [batch.column(i) for i in range(batch.num_columns - 2)]
                yield pa.record_batch([*kept, pa.array(names, pa.string()), pa.array(score)], names=[*batch.schema.names[:-2], "lang_pred", "score"])

    return run


def identify(docs: DataFrame, net: ByteNetwork | None, keep: list[Column], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of every document with ``lang_pred`` and ``score`` (the winner's probability, 0 to 1).

    Null texts and texts without a letter are ``und`` with score 0; so is every
    text when there is no network. Repeated rows get equal answers.
    """
    chosen = docs.select(*keep)
    schema = T.StructType([*chosen.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    if net is None:
        return chosen.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(*keep, text.alias("__text"), text.rlike(r"\p{L}").alias("__worded")).mapInArrow(_predict(net), schema)
