"""Exact Jaccard join of texts as sets of word shingles, by a token-group matrix.

Similar sets are first partitioned into groups.  The matrix holds which
shingles occur in which group (the union of its sets).  A set is only compared
with the members of another group if that group's union holds enough of its
shingles.  Before that, sets with too many shingles of their own are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.llm.common import mixed, numbered, slices, written
from vaultline.llm.components import components

SHINGLE_WORDS = 5

#: Two sets are similar when they share at least this percentage of their union.
PERCENT = 80

#: One in so many shingles (by hash) shows which sets have too many shingles of their own.
SAMPLED = 3

#: Hashes under which a set is placed next to similar ones, to find groups.
ORDERS = 4

#: Sets and shingles of a group, or of the sets that ask for it, that are compared in one piece.
PIECE_SETS, PIECE_SHINGLES = 256, 500_000


def spare(n: Column) -> Column:
    """How many of a set's ``n`` shingles a similar set may lack."""
    return F.floor(n * (100 - PERCENT) / 100)


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted hashes of the different runs of five words; a shorter text is one run, one without words none."""
    k = min(SHINGLE_WORDS, len(words))
    if not k:
        return words
    shingles = np.zeros(len(words) - k + 1, np.uint64)
    for i in range(k):
        shingles = mixed(shingles + words[i:len(words) - k + 1 + i])
    return np.unique(shingles)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in slices(batches, "text"):
        # On bytes, lower() changes A-Z alone and split() cuts at ASCII white space alone.
        words = [x.lower().split() if x else [] for x in batch.column("text").cast(pa.binary()).to_pylist()]
        flat = np.fromiter((w for own in words for w in own), object, sum(map(len, words)))
        hashes = hash_array(flat) if len(flat) else np.zeros(0, np.uint64)
        yield batch, [shingle_set(own) for own in np.split(hashes, np.cumsum([len(x) for x in words])[:-1])]


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, sets in _sets(batches):
        digests = [hashlib.md5(x.tobytes()).digest() if len(x) else None for x in sets]
        some = [x[x % np.uint64(SAMPLED) == 0].view(np.int64) for x in sets]
        yield pa.record_batch([batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary()),
                               pa.array(some, pa.list_(pa.int64()))], ["doc_id", "n", "digest", "some"])


def _bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seeds = mixed(np.arange(1, ORDERS + 1, dtype=np.uint64))
    for batch, sets in _sets(batches):
        first = [[int(mixed(x ^ seed).min().view(np.int64)) for seed in seeds] for x in sets]
        yield pa.record_batch([batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                               pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64())),
                               pa.array(first, pa.list_(pa.int64()))], ["doc_id", "n", "shingles", "first"])


def _with_partners(sets: DataFrame, key: str, shingles: str) -> DataFrame:
    """``sets`` (n, key, shingles) without those of which too many shingles occur under no other key."""
    each = sets.select(F.xxhash64(key).alias("own"), F.explode(shingles).alias("shingle"))
    alone = (each.groupBy("shingle").agg(F.min("own").alias("own"), F.max("own").alias("other")).where("own = other")
             .groupBy("own").agg(F.count("*").alias("alone")))
    return sets.drop(shingles).join(alone, F.xxhash64(key) == F.col("own"), "left").where(
        F.coalesce("alone", F.lit(0)) <= spare(F.col("n"))).drop("own", "alone")


def _neighbour_links(sets: DataFrame) -> DataFrame:
    """Similar pairs among sets that stand next to each other under one of the hashes."""
    places = written(numbered(sets.select("doc_id", "n", F.posexplode("first").alias("hash", "key")),
                              ["hash", "key"], ["n", "doc_id"], "place"), "set-places")
    pairs = places.alias("x").join(places.withColumn("place", F.col("place") - 1).alias("y"), ["hash", "key", "place"]).select(
        F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    of = lambda key, name: sets.select(F.col("doc_id").alias(key), F.col("shingles").alias(name))
    both = F.size(F.array_intersect("x", "y"))
    return pairs.join(of("a", "x"), "a").join(of("b", "y"), "b").where(
        100 * both >= PERCENT * (F.size("x") + F.size("y") - both)).select("a", "b")


def _grouped(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """``sets`` with their group: its number, its sets (members), its smallest set (least) and if it mixes classes.

    Sets linked so far are one class.  A large class is a group; smaller ones
    that share the same first shingle are put together, up to ``PIECE_SETS`` sets.
    """
    labelled = sets.join(classes, F.col("doc_id") == F.col("member"), "left").select(
        "doc_id", "n", "shingles", F.coalesce("class_id", "doc_id").alias("class_id"), F.col("first")[0].alias("key"))
    sizes = labelled.groupBy("class_id").agg(F.count("*").alias("size"), F.min("n").alias("n"), F.min("key").alias("key"))
    small = F.col("size") < PIECE_SETS
    total = sizes.where(small).groupBy("key").agg(F.ceil(F.sum("size") / PIECE_SETS).alias("parts"))
    group = F.when(small, F.xxhash64("key", F.pmod(F.xxhash64("class_id"), "parts"))).otherwise(F.xxhash64("class_id"))
    groups = written(sizes.join(total, "key", "left").select("class_id", "size", "n", group.alias("group")), "class-groups")
    measures = groups.groupBy("group").agg(F.sum("size").alias("members"), F.min("n").alias("least"),
                                           (F.count("*") > 1).alias("mixed"))
    return labelled.drop("key").join(groups.select("class_id", "group").join(measures, "group"), "class_id")


def _qualifying(sets: DataFrame) -> DataFrame:
    """The groups (doc_id, other) that hold enough of a set's shingles to have a similar member of another class.

    Of two groups only the smaller one asks.  A similar set lacks at most
    ``spare`` of the set's shingles, so it is enough to look for the rarest
    ``2 * spare + 1`` of them.  It lacks even fewer if it is not much smaller.
    Sets with more than ``spare`` shingles that no other group holds can't be similar to
    any set there, so they neither ask nor count as held, whatever passages they share.
    """
    tokens = sets.select("doc_id", "n", "group", "members", "least", F.explode("shingles").alias("shingle"))
    spread = tokens.select("shingle", "group").distinct().groupBy("shingle").agg(F.count("*").alias("groups"))
    rarest = Window.partitionBy("doc_id").orderBy("groups", "shingle")
    looked = F.least(2 * spare(F.col("n")) + 1, "n")
    # The set's rarest shingles come first, so the one after ``spare`` tells whether too many are its group's own.
    own = F.max(F.when(F.col("rank") == spare(F.col("n")) + 1, F.col("groups"))).over(Window.partitionBy("doc_id"))
    open_sets = written(tokens.join(spread, "shingle").withColumn("rank", F.row_number().over(rarest))
                        .withColumn("own", own).where("own > 1 and groups > 1").drop("own"), "open-shingles")
    asked = open_sets.drop("least").where(F.col("rank") <= looked)
    held = open_sets.select("shingle", "group", "members", "least").distinct().select("shingle", F.col("group").alias("other"), F.col("members").alias("other_members"), "least")
    lacking = F.least(spare(F.col("n")), F.col("n") - F.ceil(PERCENT * (F.col("n") + F.col("least")) / (100 + PERCENT)))
    others = (asked.join(held, "shingle").where(F.struct("members", "group") < F.struct("other_members", "other"))
              .groupBy("doc_id", "n", "other", "least").agg(F.count("*").alias("shared"))
              .where(F.col("shared") >= looked - lacking).select("doc_id", "other"))
    return others.union(sets.where("mixed").select("doc_id", "group"))


def _compare(table: pa.Table) -> pa.Table:
    """Links between classes that the sets that ask and the members of the group asked belong to, in one piece of each.

    Only links that join two classes not linked yet are returned, so there are fewer than sets.
    """
    asks = table.column("asks").to_numpy()
    classes, sizes = table.column("class_id").to_numpy().copy(), table.column("n").to_numpy()
    sets = [np.asarray(x) for x in table.column("shingles").combine_chunks().to_numpy(zero_copy_only=False)]
    members, links = np.flatnonzero(~asks), []
    if len(members):
        flat = np.concatenate([sets[i] for i in members])
        owner = np.repeat(np.arange(len(members)), sizes[members])
        for i in np.flatnonzero(asks):
            if (classes[members] == classes[i]).all():
                continue
            shared = np.bincount(owner[np.isin(flat, sets[i])], minlength=len(members))
            similar = 100 * shared >= PERCENT * (sizes[i] + sizes[members] - shared)
            for other in np.setdiff1d(classes[members[similar]], classes[i]):
                links.append((classes[i], other))
                classes[classes == other] = classes[i]
    return pa.table({name: pa.array([x[k] for x in links], pa.int64()) for k, name in enumerate("ab")})


def _group_links(sets: DataFrame, opened: DataFrame) -> DataFrame:
    """Links between the classes of similar sets, from comparing each set with the groups opened for it, piece by piece."""
    asking = sets.select("doc_id", "class_id", "n", "shingles").join(opened, "doc_id").select(
        "doc_id", "class_id", "n", "shingles", F.col("other").alias("group"), F.lit(True).alias("asks"))
    asked = sets.join(opened.select(F.col("other").alias("group")).distinct(), "group", "left_semi").select(
        "doc_id", "class_id", "n", "shingles", "group", F.lit(False).alias("asks"))
    rows = written(asking.union(asked), "opened-groups")
    pieces = lambda asks: F.ceil(F.greatest(F.count_if(F.col("asks") == asks) / PIECE_SETS,
                                            F.sum(F.when(F.col("asks") == asks, F.col("n"))) / PIECE_SHINGLES))
    sizes = rows.groupBy("group").agg(pieces(True).alias("askers"), pieces(False).alias("askeds"))
    own, others = F.when(F.col("asks"), F.col("askers")).otherwise(F.col("askeds")), F.when(
        F.col("asks"), F.col("askeds")).otherwise(F.col("askers"))
    cells = (rows.join(sizes, "group").withColumn("own", F.pmod(F.xxhash64("doc_id"), own))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1))))
    return (cells.select("class_id", "n", "shingles", "asks", "group", F.when(F.col("asks"), F.col("own")).otherwise(
        F.col("other")).alias("asker"), F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")).alias("piece"))
        .groupBy("group", "asker", "piece").applyInArrow(_compare, "a long, b long"))


def linked_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of each of ``docs`` (doc_id, text; other columns are ignored).

    Words are what stands between ASCII white space, A-Z in lower case.  Two
    documents are linked when at least 80 percent of all their different
    five-word shingles are in both; ``component_id`` is the smallest doc_id that
    links lead to.  No link is missed: all filters only leave out pairs that
    cannot be similar (shingles are compared by 64-bit hashes).  Documents
    without a word, null texts included, have no shingles and no links.
    Repeated rows give repeated results, and an empty table none; rows with equal
    doc_id must have equal texts.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = written(texts.mapInArrow(_profiles, "doc_id long, n long, digest binary, some array<long>"), "shingle-profiles")
    equal = profiles.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    likely = _with_partners(profiles.where("n > 0"), "digest", "some").select("digest", F.col("doc_id").alias("first_id"))
    likely = written(likely.join(equal, ["digest", "first_id"], "left_semi").select(F.col("first_id").alias("doc_id")),
                     "likely-sets")
    bodies = written(texts.join(likely, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(
        _bodies, "doc_id long, n long, shingles array<long>, first array<long>"), "shingle-sets")
    sets = written(bodies.join(_with_partners(bodies, "doc_id", "shingles").select("doc_id"), "doc_id", "left_semi"),
                   "shingle-sets")

    near = written(_neighbour_links(sets), "near-links")
    classes = components(near)
    grouped = written(_grouped(sets, classes), "shingle-groups")
    far = _group_links(grouped, written(_qualifying(grouped), "qualifying-groups"))
    found = components(classes.select(F.col("member").alias("a"), F.col("class_id").alias("b")).union(far))
    ids = equal.join(found, F.col("first_id") == F.col("member"), "left").select(
        "digest", F.coalesce("class_id", "first_id").alias("component_id"))
    return profiles.select("doc_id", "n", "digest").join(ids, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of similar documents, link by link, that each document belongs to."""
    return linked_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
