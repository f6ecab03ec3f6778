"""Queries over a folder of tables: each applies one operator to a whole table and returns its full result."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexstats.llm import exact_dedup, filter_audit, language_id, near_dedup, neighbours, packing, privacy, repeated_passages, secrets, segmentation, source_divergence, token_files
from lexstats.llm.secret_examples import example_findings
from lexstats.session import new_work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "documents")


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and give each document's place, length and checksum as read back."""

    def checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        view = memoryview(ids).cast("B")
        return np.array([zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], np.int64)

    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(_documents(spark, tables_dir), path)
    return token_files.decoded(token_files.read_token_files(spark, path), path, checksums, "ids_crc32 long")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have identical texts, and which of them stays."""
    return exact_dedup.mark_copies(_documents(spark, tables_dir))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents share four fifths of their four-word shingles, and which of them stays."""
    return near_dedup.near_duplicates(_documents(spark, tables_dir), size=4)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1,024 tokens."""
    return packing.pack_documents(_documents(spark, tables_dir))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = _documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    net = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs, net, [F.col("doc_id"), held_out.alias("held_out")])


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data in every document, with counts by kind."""
    found = privacy.find_personal_data(_documents(spark, tables_dir))
    names = F.array(*[F.lit(k) for k in privacy.KINDS])
    base = F.transform("spans", lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"]))
    terms = F.transform("terms", lambda t: F.concat_ws(":", F.lit("term"), t["start"], t["end"]))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(privacy.KINDS)]
    return found.select("doc_id", *counts, F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"), F.array_join(F.concat(base, terms), ",").alias("spans"))


def credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in all documents, told from harmless strings by what made-up examples look like."""
    docs = _documents(spark, tables_dir)
    return secrets.find_secrets(docs, example_findings(docs))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def segmented_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best segmentation of every document into SentencePiece pieces: their number and checksum, checked by decoding."""

    def checksums(pieces: list[np.ndarray]) -> list[pa.Array]:
        return [pa.array([len(ids) for ids in pieces], pa.int64()), pa.array([zlib.crc32(ids.tobytes()) for ids in pieces], pa.int64())]

    return segmentation.segment_documents(_documents(spark, tables_dir), take=checksums, schema="n_pieces long, ids_crc32 long")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes from every source, in every order they could run in."""
    return filter_audit.audit_filters(_documents(spark, tables_dir), _table(spark, tables_dir, "labels"))


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 words that an earlier one has, as a checksum."""
    kept = repeated_passages.remove_repeated_passages(_documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the words that set each apart."""
    return source_divergence.source_divergence(_documents(spark, tables_dir))
