"""Near duplicates: Order MinHash finds candidates, banded alignment verifies them.

Texts are compared as sequences of words, in lower case and without
punctuation.  Two texts are similar when the words that they share in the same
order are at least 0.8 of all words of both, shared ones counted once.  Up to a
tenth of the words of a text may so be replaced.  Texts of more than 24 words
must also share 0.3 of their runs of five words, which sets edited copies apart
from texts that only use the same words.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import mixed, numbered, slices, word_hashes, written
from vaultline.llm.components import components

SHINGLE_WORDS = 5
SIMILARITY = 0.8

#: Each of the sketches keeps this many shingles in text order.  Where a twentieth of the words was replaced, about
#: 0.6 of all shingles are shared and the texts miss each other in all 24 about once in 500 times; where a tenth was,
#: about once in six.
SKETCHES, SKETCH_SHINGLES = 24, 3

#: Texts of up to this many words also have a bucket key for each word left out, since one changed word may break most
#: of their shingles.
SHORT_WORDS = 24

#: Share of common five-word runs that longer texts need; replacing every tenth word leaves about 0.4.
RUN_SHARE = 0.3

#: Longer stretches than this without a common run of five words count as different, whatever words they share.
GAP_WORDS = 50

#: Sketches that suffice to connect large groups of copies, before all are used for what is left.
FIRST_SKETCHES = 3

#: Places up to which members of a bucket are compared one by one, and documents in a block after that.
NEIGHBOURS, BLOCK_DOCUMENTS = 4, 256


def labelled_shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash of every run of ``size`` words and of how often it stood in the text before; a shorter text is one run."""
    k = min(size, len(words))
    if not k:
        return words
    shingles = np.zeros(len(words) - k + 1, np.uint64)
    for i in range(k):
        shingles = mixed(shingles + words[i:len(words) - k + 1 + i])
    order = np.argsort(shingles, kind="stable")
    ordered = shingles[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    if not new.all():
        at = np.arange(len(order))
        repeats = at - np.maximum.accumulate(np.where(new, at, 0))
        shingles[order] = np.where(new, ordered, mixed(ordered + repeats.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))
    return shingles


def order_min_hashes(shingles: np.ndarray) -> np.ndarray:
    """One key per sketch: the shingles with the smallest hashes under its seed, in text order."""
    keep, keys = min(SKETCH_SHINGLES, len(shingles)), []
    seeds = mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64))
    for some in np.array_split(seeds, min(SKETCHES, 1 + len(shingles) * SKETCHES // 1_000_000)):
        ranks = mixed(shingles ^ some[:, None])
        places = np.sort(np.argpartition(ranks, keep - 1, axis=1)[:, :keep], axis=1)
        key = some.copy()
        for i in range(keep):
            key = mixed(key + shingles[places[:, i]])
        keys.append(key)
    return np.concatenate(keys)


def bucket_keys(words: np.ndarray) -> np.ndarray:
    """The keys of all sketches of a text; of a short one also its own key and one for each word left out.

    Short texts that differ in one word, added, left out or replaced, so always share a key.
    """
    keys = order_min_hashes(labelled_shingles(words))
    if len(words) > SHORT_WORDS:
        return keys
    fewer = [words, *(np.delete(words, i) for i in range(len(words)) if len(words) > 1)]
    return np.concatenate([keys, np.unique(np.array([_sequence_hash(x) for x in fewer], np.uint64))])


def _sequence_hash(words: np.ndarray) -> np.uint64:
    return mixed(np.bitwise_xor.reduce(mixed(words + mixed(np.arange(1, len(words) + 1, dtype=np.uint64))), keepdims=True))[0]


def _ascending(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The longest chain of matches (i, j), given in order of i, that ascends in j too."""
    if (np.diff(j) > 0).all():  # also if there is none
        return i, j
    ends, last, before = [], [], np.full(len(j), -1)
    for k, x in enumerate(j.tolist()):
        at = bisect_left(ends, x)
        ends[at:at + 1], last[at:at + 1] = [x], [k]
        before[k] = last[at - 1] if at else -1
    chain = [last[-1]]
    while before[chain[-1]] >= 0:
        chain.append(before[chain[-1]])
    return i[chain[::-1]], j[chain[::-1]]


def _common_in_order(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence of two short word sequences.

    A row of the table of alignments is kept as the bits of one integer: a bit
    is clear where the common part grows.
    """
    places: dict[int, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    full = row = (1 << len(a)) - 1
    for word in b:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def aligned(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether the words that ``a`` and ``b`` share in order reach the similarity.

    Similar texts differ by a limited number of words added and left out, so
    only matches in that band around the diagonal count.  Common runs of five
    words anchor the alignment; the stretches between them, up to a limit, are
    aligned word by word if that can still reach the similarity.
    """
    least = similarity * (len(a) + len(b)) / (1 + similarity) - 1e-9
    if min(len(a), len(b)) < least:
        return False
    if len(np.intersect1d(labelled_shingles(a, 1), labelled_shingles(b, 1), assume_unique=True)) < least:
        return False
    if min(len(a), len(b)) < SHINGLE_WORDS:
        return _common_in_order(a.tolist(), b.tolist()) >= least
    own, other = labelled_shingles(a), labelled_shingles(b)
    _, i, j = np.intersect1d(own, other, assume_unique=True, return_indices=True)
    if min(len(a), len(b)) > SHORT_WORDS and len(i) * (1 + RUN_SHARE) < RUN_SHARE * (len(own) + len(other)):
        return False
    order = np.argsort(i)
    i, j = i[order], j[order]
    near = np.abs(i - j) <= len(a) + len(b) - 2 * least
    i, j = _ascending(i[near], j[near])
    first = np.flatnonzero((np.diff(i, prepend=-2) != 1) | (np.diff(j, prepend=-2) != 1))
    sizes = np.diff(first, append=len(i)) + SHINGLE_WORDS - 1
    shared, at_a, at_b, gaps = 0, 0, 0, []
    for x, y, size in [*zip(i[first].tolist(), j[first].tolist(), sizes.tolist()), (len(a), len(b), 0)]:
        skip = max(at_a - x, at_b - y, 0)
        if skip > size:
            continue
        x, y = x + skip, y + skip
        if 0 < x - at_a <= GAP_WORDS and 0 < y - at_b <= GAP_WORDS:
            gaps.append((at_a, x, at_b, y))
        shared += size - skip
        at_a, at_b = x + size - skip, y + size - skip
    hoped = shared + sum(min(x - u, y - v) for u, x, v, y in gaps)
    for u, x, v, y in gaps:
        if shared >= least or hoped < least:
            break
        found = _common_in_order(a[u:x].tolist(), b[v:y].tolist())
        shared, hoped = shared + found, hoped - min(x - u, y - v) + found
    return shared >= least


def _sketches(batches):
    for batch in slices(batches, "text"):
        words, sizes = word_hashes(batch.column("text").to_pylist())
        rows = []
        for key, own in zip(batch.column("doc_id").to_pylist(), np.split(words, np.cumsum(sizes)[:-1])):
            if len(own):
                rows.append((key, hashlib.md5(own.tobytes()).digest(), len(own), bucket_keys(own).view(np.int64)))
            else:
                rows.append((key, None, 0, []))
        yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), _KINDS)], ["doc_id", "words", "n", "keys"])


_KINDS = [pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int64())]


def _bodies(batches):
    for batch in slices(batches, "text"):
        words, sizes = word_hashes(batch.column("text").to_pylist())
        bodies = [own.tobytes() for own in np.split(words, np.cumsum(sizes)[:-1])]
        yield pa.record_batch([batch.column("doc_id"), pa.array(bodies, pa.binary())], ["doc_id", "body"])


def _verified(batches):
    for batch in batches:
        same = [aligned(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64))
                for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())]
        yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(same, pa.bool_()))


def _links(pairs: DataFrame, bodies: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar."""
    of = lambda key, name: bodies.select(F.col("doc_id").alias(key), F.col("body").alias(name))
    return pairs.join(of("a", "x"), "a").join(of("b", "y"), "b").mapInArrow(_verified, "a long, b long")


def _pairs(members: DataFrame, nearest: int, furthest: int) -> DataFrame:
    """Pairs of members of one bucket that stand between ``nearest`` and ``furthest`` places apart.

    Pairs are small but dear to align, so they are dealt to a set number of
    tasks, which Spark doesn't merge by size.
    """
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ahead = members.select("key", F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("class_id").alias("class_a"),
                           F.explode(F.sequence(F.col("place") + nearest, F.col("place") + furthest)).alias("place"))
    return ahead.join(members, ["key", "place"]).where(
        (F.least("n", "n_a") >= SIMILARITY * F.greatest("n", "n_a")) & (F.col("class_id") != F.col("class_a"))).select(
        F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b")).repartition(tasks, "a", "b").distinct()


def shared_counts(documents: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the documents share, as a matrix."""
    row = np.repeat(np.arange(len(documents)), [len(x) for x in documents])
    _, column, times = np.unique(np.concatenate(documents), return_inverse=True, return_counts=True)
    row, column = row[times[column] > 1], column[times[column] > 1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], np.cumsum(np.diff(column[order], prepend=-1) > 0) - 1
    shared = np.zeros((len(documents), len(documents)), np.float32)
    for low in range(0, int(column.max(initial=-1)) + 1, 4096):
        own = slice(*np.searchsorted(column, [low, low + 4096]))
        some = np.zeros((len(documents), 4096), np.float32)
        some[row[own], column[own] - low] = 1
        shared += some @ some.T
    return shared


def _compare_block(table: pa.Table) -> pa.Table:
    """Links between the documents of two blocks of a bucket, or within one.

    Only pairs that share enough words in any order, counted for all at once,
    are aligned.
    """
    ids, classes = (table.column(c).to_numpy() for c in ("doc_id", "class_id"))
    texts = [np.frombuffer(x, np.uint64) for x in table.column("body").to_pylist()]
    sizes, words = np.array([len(x) for x in texts]), shared_counts([labelled_shingles(x, 1) for x in texts])
    enough = words * (1 + SIMILARITY) >= SIMILARITY * np.add.outer(sizes, sizes) - 1e-3
    links = [(ids[i], ids[j]) for i, j in np.argwhere(np.triu(enough & (classes[:, None] != classes), 1))
             if aligned(texts[i], texts[j])]
    return pa.table({name: pa.array([x[k] for x in links], pa.int64()) for k, name in enumerate("ab")})


def _block_links(members: DataFrame, bodies: DataFrame) -> DataFrame:
    """Links between all members of a bucket that are in different classes, block against block."""
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block, last = F.floor(F.col("place") / BLOCK_DOCUMENTS), F.floor((F.col("size") - 1) / BLOCK_DOCUMENTS)
    cells = members.select("key", "doc_id", "class_id", block.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
    return (cells.join(bodies, "doc_id")
            .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                    "doc_id", "class_id", "body")
            .repartition(tasks, "key", "low", "high").groupBy("key", "low", "high").applyInArrow(_compare_block, "a long, b long"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id and class_id (smallest doc_id of its class) of every document.

    Texts with the same words form one class at once and are compared as one.
    The rest meet in buckets of equal sketches.  Members of a bucket stand in
    random order; each is compared with its neighbours, which connects most
    groups of copies at the cost of a few comparisons for each.  In buckets
    that still hold texts of different classes, blocks of documents are then
    compared with each other as matrices.  So every pair of a bucket is either
    in one class or has been compared, and only similar pairs leave a task.
    Texts without a word, null ones included, each have a class of their own.
    """
    sketches = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _sketches, "doc_id long, words binary, n long, keys array<long>"), "sketches")
    same = sketches.where("words is not null").groupBy("words").agg(F.min("doc_id").alias("first_id"))
    firsts = sketches.join(same.withColumnRenamed("first_id", "doc_id"), ["doc_id", "words"], "left_semi")
    buckets = firsts.select("doc_id", "n", F.posexplode("keys").alias("sketch", "key"))
    shared = buckets.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = written(buckets.join(shared, "key").withColumn("random", F.xxhash64("doc_id", "key")), "buckets")
    members = written(numbered(buckets, ["key"], ["random", "doc_id"], "place").drop("random"), "members")
    bodies = written(docs.select(F.col("doc_id").cast("long"), "text")
                     .join(members.select("doc_id").distinct(), "doc_id", "left_semi")
                     .mapInArrow(_bodies, "doc_id long, body binary"), "bodies")

    own = members.where(F.col("sketch") < FIRST_SKETCHES).withColumn("class_id", F.col("doc_id"))
    classes = components(_links(_pairs(own, 1, 1), bodies))
    apart = 1
    while True:
        labelled = members.join(classes, F.col("doc_id") == F.col("member"), "left").withColumn(
            "class_id", F.coalesce("class_id", "doc_id"))
        open_keys = labelled.where(F.col("size") > apart).groupBy("key").agg(
            F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high").select("key")
        left = written(labelled.join(open_keys, "key", "left_semi"), "open-buckets")
        if left.isEmpty():
            break
        blocks = apart >= NEIGHBOURS
        links = written(_block_links(left, bodies) if blocks else _links(_pairs(left, apart, 2 * apart - 1), bodies), "links")
        if not links.isEmpty():
            classes = components(classes.select(F.col("member").alias("a"), F.col("class_id").alias("b")).union(links))
        if blocks:
            break
        apart *= 2
    found = same.join(classes, F.col("first_id") == F.col("member"), "left").select(
        "words", F.coalesce("class_id", "first_id").alias("class_id"))
    return sketches.select("doc_id", "words").join(found, "words", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, that with the smallest doc_id."""
    extra = near_duplicate_classes(docs).where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to, and whether the document stays."""
    classes = near_duplicate_classes(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))
