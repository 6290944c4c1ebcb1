"""Packing tokenised documents into training sequences of a fixed length.

Pieces of equal length are interchangeable, so the packing is decided on the
number of pieces of each length, at most one count per token of a sequence,
whatever the size of the corpus.  Spark then numbers the pieces of each length
and looks up the place that the plan gives to each number.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import numbered, slices, written
from vaultline.llm.token_files import tokenizer_text
from vaultline.llm.tokens import encoder

SEQUENCE_TOKENS = 2048
CELL_ROWS = 1_000_000


class Run(NamedTuple):
    """Pieces ``first`` .. ``first + count - 1`` of one length go to ``count`` sequences from ``sequence`` on."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Run]:
    """Places every piece, given the number of pieces of each length.

    At most two pieces above a third of the capacity fit one sequence.  The
    longest left takes the longest partner that fits, which pairs as many as
    can be paired.  Smaller pieces then go, longest first, into the smallest
    gap that holds them, and open new sequences only when none does.
    """
    left = {n: c for n, c in counts.items() if c}
    if any(not 0 < n <= capacity for n in left):
        raise ValueError("lengths must lie between 1 and the capacity")
    used: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    runs: list[Run] = []
    opened = 0

    def place(length: int, count: int, sequence: int, gap: int) -> None:
        runs.append(Run(length, used[length], count, sequence, capacity - gap))
        used[length] += count
        left[length] -= count

    def fill(length: int, sequence: int, size: int, gap: int) -> int:
        """Puts pieces of one length into ``size`` equal gaps, each full before the next; returns how many it used."""
        done, each = 0, gap // length
        while done < size and (count := left[length]):
            full, pieces = (min(size - done, count // each), each) if count >= each else (1, count)
            for k in range(pieces):
                place(length, full, sequence + done, gap - k * length)
            gaps[gap - pieces * length].append((sequence + done, full))
            done += full
        return done

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        while count := left[length]:
            partner = next((n for n in large if n <= capacity - length and left[n] > (n == length)), None)
            if partner is not None:
                count = min(count, left[partner]) if partner != length else count // 2
            place(length, count, opened, capacity)
            if partner is not None:
                place(partner, count, opened, capacity - length)
            gaps[capacity - length - (partner or 0)].append((opened, count))
            opened += count

    for length in sorted((n for n in left if left[n]), reverse=True):
        for gap in range(length, capacity):
            while left[length] and gaps[gap]:
                start, size = gaps[gap].pop()
                done = fill(length, start, size, gap)
                if done < size:
                    gaps[gap].append((start + done, size - done))
        while left[length]:
            opened += fill(length, opened, left[length], capacity)
    return runs


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of each piece of each document.

    A document is its ids and ``end_id``; only one longer than ``capacity``
    is cut, into full pieces and a rest.  A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity

    def cut(batches):
        encode_texts = encoder(shared.value).encode
        for batch in slices(batches, "text"):
            rows = [(key, at // step, at // 4, len(part) // 4, zlib.crc32(part))
                    for key, ids in zip(batch.column("doc_id").to_pylist(),
                                        encode_texts(batch.column("text").to_pylist(), end))
                    for at in range(0, len(ids), step) for part in [ids[at:at + step]]]
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence_id and offset of each.

    ``pieces`` must be stored, since it is read twice, and have the columns
    doc_id, piece and length.  Pieces of one length are numbered in cells of
    about a million rows, so that no length, however common, needs one task.
    Repeated rows each get a place of their own.
    """
    cells = 1 + pieces.count() // CELL_ROWS
    counts = {row[0]: row[1] for row in pieces.groupBy("length").count().collect()}
    by_length: dict[int, list[Run]] = defaultdict(list)
    for run in plan_packing(counts, capacity):
        by_length[run.length].append(run)
    table = {n: np.array(runs, np.int64) for n, runs in by_length.items()}
    shared = pieces.sparkSession.sparkContext.broadcast(table)

    def look_up(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for n in np.unique(length):
                runs, own = shared.value[n], np.flatnonzero(length == n)
                at = runs[np.searchsorted(runs[:, 1], rank[own], side="right") - 1]
                sequence[own] = at[:, 3] + rank[own] - at[:, 1]
                offset[own] = at[:, 4]
            yield pa.record_batch([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                  [*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = numbered(pieces, ["length"], ["doc_id", "piece"], "rank", cells)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema.fields[:-1])
    return ranked.mapInArrow(look_up, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Tokenises and packs whole documents; one row per piece."""
    return pack(written(token_pieces(docs, tokenizer_json), "pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, packed into as few training sequences as possible."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_text("word_bpe_49k.json"))
