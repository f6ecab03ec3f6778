"""Token ids in compact binary files: frequency-ranked ids, byte-aligned codes and separate control bytes.

Ids are replaced by their rank in the corpus, the most frequent first, so
that common ones take one byte. A document's ranks are stored in one to four
bytes each (``data``, low byte first); two bits for each rank, four ranks to a
byte, say how many (``control``). A table over all 256 control bytes gives the
lengths of four ranks at once, so a reader needs no loop over ids.

A folder of token files holds

* ``documents/`` — Parquet files in ascending document order: ``shard, doc_id,
  start_in_shard, n_tokens, control, data``; a higher shard follows a lower one;
* ``ranks/`` — ``rank, token_id``, at most one row for each id of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexstats.llm.scratch import stored, texts
from lexstats.llm.tokens import TextEncoder, tokenizer_file

#: Lengths of the four ranks that each control byte describes.
LENGTHS = (((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1).astype(np.uint8)
_STEP = 500
_TOKENS = "doc_id long, ids binary"


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Byte strings of a byte array cut at ``offsets``."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column, one after another, and each row's offset."""
    ends = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1 + column.offset)[column.offset :].astype(np.int64)
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def encode_ranks(ranks: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Control bytes, data bytes, and the offsets of each document in both."""
    length = 1 + (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    ends = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])
    data = np.empty(ends[-1], np.uint8)
    data[ends[:-1]] = ranks & 255
    for k in range(1, int(length.max(initial=1))):
        live = length > k
        data[ends[:-1][live] + k] = (ranks[live] >> (8 * k)) & 255
    n = np.diff(offsets)
    slots = np.concatenate([[0], np.cumsum(-(-n // 4))])
    codes = np.zeros(4 * slots[-1], np.uint8)
    codes[np.arange(len(ranks)) + np.repeat(4 * slots[:-1] - offsets[:-1], n)] = length - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    return control, data, slots, ends[offsets]


def decode_ranks(control: np.ndarray, data: np.ndarray, slots: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The ranks of documents with ``n`` ids each whose control bytes start at ``slots``."""
    offsets = np.cumsum(n) - n
    length = LENGTHS[control].ravel()[np.arange(n.sum()) + np.repeat(4 * slots[:-1] - offsets, n)]
    at = np.cumsum(length, dtype=np.int64) - length
    ranks = data[at].astype(np.uint32)
    for k in range(1, int(length.max(initial=1))):
        live = np.flatnonzero(length > k)
        ranks[live] |= data[at[live] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


def _tokenize(path: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(path)
        kind = np.uint16 if encoder.size <= 1 << 16 else np.uint32
        for batch in batches:
            for number, ids, offsets in encoder.encode(batch.column("text"), end):
                ids = ids.astype(kind)
                yield pa.record_batch([batch.column("doc_id").slice(number, len(offsets) - 1), _binary(ids.view(np.uint8), offsets * ids.itemsize)], names=["doc_id", "ids"])

    return run


def _count(kind: str, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(_bytes(batch.column("ids"))[0].view(kind), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["token_id", "n"])

    return run


def _encode(kind: str, rank: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for whole in batches:
            for low in range(0, whole.num_rows, _STEP):
                batch = whole.slice(low, _STEP)
                ids, ends = _bytes(batch.column("ids"))
                ids, offsets = ids.view(kind), ends // np.dtype(kind).itemsize
                control, data, slots, cuts = encode_ranks(rank[ids], offsets)
                yield pa.record_batch(
                    [batch.column("shard"), batch.column("doc_id"), pa.array(start + offsets[:-1]), pa.array(np.diff(offsets)), _binary(control, slots), _binary(data, cuts)],
                    names=["shard", "doc_id", "start_in_shard", "n_tokens", "control", "data"],
                )
                start += int(offsets[-1])

    return run


def write_token_files(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, end: int = 0) -> None:
    """Write the token ids of all documents, each followed by ``end``, to the folder ``path``.

    Null and empty texts are the end id alone. Documents come in ascending id
    order; rows that share an id follow each other, ordered by their ids. An
    empty table gives empty files.
    """
    file = tokenizer or tokenizer_file()
    size = TextEncoder(file).size
    kind = "uint16" if size <= 1 << 16 else "uint32"
    tokens = stored(texts(docs, id_col, text_col).mapInArrow(_tokenize(file, end), _TOKENS), "tokens", "zstd")
    counts = tokens.select("ids").mapInArrow(_count(kind, size), "token_id long, n long").groupBy("token_id").agg(F.sum("n").alias("n"))
    # As many rows as the vocabulary has ids, whatever the size of the corpus.
    ranked = [r["token_id"] for r in counts.orderBy(F.desc("n"), "token_id").select("token_id").collect()]
    rank = np.zeros(size, np.uint32)
    rank[ranked] = np.arange(len(ranked))
    spark = docs.sparkSession
    spark.createDataFrame(list(enumerate(ranked)), "rank long, token_id long").coalesce(1).write.parquet(f"{path}/ranks")
    in_order = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids").withColumn("shard", F.spark_partition_id())
    schema = "shard int, doc_id long, start_in_shard long, n_tokens long, control binary, data binary"
    in_order.mapInArrow(_encode(kind, rank), schema).write.option("compression", "zstd").parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, control, data`` of the documents at ``path``; ``start`` counts the ids of all documents before."""
    documents = spark.read.parquet(f"{path}/documents")
    shards = documents.groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect()  # a row for each file
    before, total = {}, 0
    for s in shards:
        before[s["shard"]] = total
        total += s["n"]
    firsts = spark.createDataFrame(list(before.items()), "shard int, first long")
    return documents.join(F.broadcast(firsts), "shard").select("doc_id", (F.col("first") + F.col("start_in_shard")).alias("start"), "n_tokens", "control", "data")


def decoded(files: DataFrame, path: str, take, schema: str) -> DataFrame:
    """Apply ``take(ids, offsets)``, which gives one column of values, to the decoded documents of ``read_token_files``.

    The result has ``doc_id, start, n_tokens`` and that column, named and typed by ``schema``.
    """
    ranks = files.sparkSession.read.parquet(f"{path}/ranks").orderBy("rank").collect()
    ids_of = np.array([r["token_id"] for r in ranks], np.uint32)
    name = schema.split()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, _STEP):
                batch = whole.slice(low, _STEP)
                control, slots = _bytes(batch.column("control"))
                n = batch.column("n_tokens").to_numpy()
                ids = ids_of[decode_ranks(control, _bytes(batch.column("data"))[0], slots, n)]
                values = take(ids, np.concatenate([[0], np.cumsum(n)]))
                yield pa.record_batch([batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(values)], names=["doc_id", "start", "n_tokens", name])

    return files.mapInArrow(run, f"doc_id long, start long, n_tokens long, {schema}")
