"""Token ids of a corpus as compact files.

A folder of token files holds two Parquet tables:

* ``codebook``: the length in bits of each id's Huffman code (id, bits);
* ``documents``: per document its id, the range of ids it lies in (part),
  its number of token ids, their codes as bytes, and checkpoints: the bit
  offset of every 1024th token.

File n holds part n, in ascending doc_id order, so the files in order hold
the corpus in order.  A block between two checkpoints is decoded alone.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.llm.common import slices, written
from vaultline.llm.huffman import Codebook, code_lengths
from vaultline.llm.tokens import encoder
from vaultline.sources.store import workspace

BLOCK_TOKENS = 1024
PART_BYTES = 32_000_000
#: Bytes that a task encodes or decodes at a time; the arrays for it take some 50 times as much.
SLICE_BYTES = 1_000_000


def _vocabulary(tokenizer_json: str) -> int:
    from tokenizers import Tokenizer

    return max(Tokenizer.from_str(tokenizer_json).get_vocab(with_added_tokens=True).values()) + 1


def tokenised(docs: DataFrame, tokenizer_json: str, bounds: list[float], end_id: int) -> DataFrame:
    """doc_id, part (place of doc_id among ``bounds``), and ids as unsigned 16-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        encode_texts = encoder(shared.value).encode
        for batch in slices(batches, "text", SLICE_BYTES):
            ids = [np.frombuffer(x, "<u4").astype("<u2").tobytes()
                   for x in encode_texts(batch.column("text").to_pylist(), end)]
            keys = batch.column("doc_id")
            parts = np.searchsorted(bounds, keys.fill_null(-2**63).to_numpy(zero_copy_only=False).astype(float))
            yield pa.record_batch([keys, pa.array(parts, pa.int32()), pa.array(ids, pa.binary())],
                                  ["doc_id", "part", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, part int, ids binary")


def _count_ids(batches):
    counts = np.zeros(1 << 16, np.int64)
    for batch in slices(batches, "ids", SLICE_BYTES):
        counts += np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u2"), minlength=1 << 16)
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(used, pa.int32()), pa.array(counts[used])], ["id", "n"])


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 0) -> None:
    """Encodes the whole text of every document and writes it to ``path``.

    ``end_id`` follows each document; a null text is empty.  Ids must fit 16
    bits.  The code is built from the counts of all ids of the corpus, a table
    that the vocabulary bounds.  Rows with a null doc_id come first; rows that
    repeat a doc_id all stay, next to each other.
    """
    spark = docs.sparkSession
    if _vocabulary(tokenizer_json) > 1 << 16:
        raise ValueError("token files hold ids below 65536")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + total // PART_BYTES
    bounds = docs.select(F.col("doc_id").cast("double").alias("k")).approxQuantile(
        "k", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    plain = written(tokenised(docs, tokenizer_json, sorted(bounds), end_id), "tokens")
    counts = np.zeros(1 << 16, np.int64)
    for row in plain.select("ids").mapInArrow(_count_ids, "id int, n long").groupBy("id").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    lengths = code_lengths(counts)
    used = np.flatnonzero(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id int, bits int").coalesce(1).write.parquet(
        f"{path}/codebook")

    def compress(batches):
        book = Codebook(lengths)
        for batch in slices(batches, "ids", SLICE_BYTES):
            ids = batch.column("ids").to_pylist()
            sizes = np.array([len(x) // 2 for x in ids], np.int64)
            codes, offsets = book.encode(np.frombuffer(b"".join(ids), "<u2"), sizes, BLOCK_TOKENS)
            yield pa.record_batch([batch.column("doc_id"), batch.column("part"), pa.array(sizes),
                                   pa.array(codes, pa.binary()), pa.array(offsets, pa.list_(pa.int64()))],
                                  ["doc_id", "part", "n_tokens", "codes", "checkpoints"])

    (plain.mapInArrow(compress, "doc_id long, part int, n_tokens long, codes binary, checkpoints array<long>")
     .repartitionById(parts, "part").sortWithinPartitions("part", "doc_id")
     .write.parquet(f"{path}/documents"))


def _decoder(spark: SparkSession, path: str):
    """A function over batches of the files' documents that yields doc_id, part, n_tokens and ids."""
    lengths = np.zeros(1 << 16, np.uint8)
    for row in spark.read.parquet(f"{path}/codebook").collect():
        lengths[row.id] = row.bits

    def expand(batches):
        book = Codebook(lengths)
        for batch in slices(batches, "codes", SLICE_BYTES):
            sizes = batch.column("n_tokens").to_numpy()
            offsets = batch.column("checkpoints").flatten().to_numpy()
            ids = book.decode(batch.column("codes").to_pylist(), sizes, [offsets], BLOCK_TOKENS).astype("<u4")
            ends = np.cumsum(sizes)
            yield pa.record_batch([batch.column("doc_id"), batch.column("part"), batch.column("n_tokens"),
                                   pa.array([ids[b - n:b].tobytes() for b, n in zip(ends, sizes)], pa.binary())],
                                  ["doc_id", "part", "n_tokens", "ids"])

    return expand


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, part, n_tokens and ids (little-endian unsigned 32-bit) of every document in the files."""
    return spark.read.parquet(f"{path}/documents").mapInArrow(
        _decoder(spark, path), "doc_id long, part int, n_tokens long, ids binary")


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Each stored document's place in the corpus: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it: those of earlier
    parts, whose sums are few, and those before it in its own part.  Ids are
    checked in the worker that decodes them, so that only their sums leave it.
    """
    decode = _decoder(spark, path)

    def checksums(batches):
        for batch in decode(batches):
            sums = [zlib.crc32(x) for x in batch.column("ids").to_pylist()]
            yield pa.record_batch([*batch.columns[:3], pa.array(sums, pa.int64())],
                                  ["doc_id", "part", "n_tokens", "ids_crc32"])

    rows = written(spark.read.parquet(f"{path}/documents").mapInArrow(
        checksums, "doc_id long, part int, n_tokens long, ids_crc32 long"), "token-index")
    sums = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()
    before, total = [], 0
    for part, n in sorted(map(tuple, sums)):
        before.append((part, total))
        total += n
    offsets = spark.createDataFrame(before, "part int, before long")
    earlier = Window.partitionBy("part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("before") + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).alias("start"),
        "n_tokens", "ids_crc32")


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """A tokenizer's JSON, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def corpus_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all documents as token files and lists what the files hold."""
    path = workspace(spark, "token-files")
    write_token_files(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_text("byte_bpe_50k.json"), path)
    return token_file_index(spark, path)
