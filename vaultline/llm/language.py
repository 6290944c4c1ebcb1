"""Languages of texts and of the parts of mixed-language texts.

The script of a word narrows the languages that it can be in; counts of its
letter runs rate those.  Viterbi decoding with a penalty for each change of
language then labels the words, so that a text falls into spans.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from vaultline.llm.common import mixed, slices

FEATURES = 1 << 15

#: Different texts of each language that a model learns from.
TRAINING_TEXTS = 20_000

SWITCH_PENALTY = 8.0

#: First code points of the Unicode ranges that tell scripts apart; what lies between belongs to the range before.
SCRIPTS = {0x0: "Latin", 0x370: "Greek", 0x400: "Cyrillic", 0x530: "Armenian", 0x590: "Hebrew", 0x600: "Arabic",
           0x900: "Devanagari", 0x980: "Bengali", 0xA00: "Indic", 0xE00: "Thai", 0xE80: "Lao", 0x10A0: "Georgian",
           0x1100: "Hangul", 0x1200: "Ethiopic", 0x1780: "Khmer", 0x1E00: "Latin extended", 0x3040: "Kana",
           0x3400: "Han", 0xAC00: "Hangul syllables"}

#: Signs such as fractions and Roman numerals, which regular expressions count as part of words; none lies beyond plane 1.
_NUMERALS = {chr(c): " " for c in range(0x20000) if unicodedata.category(chr(c)) in ("Nl", "No")}
_WITHOUT_NUMERALS = str.maketrans(_NUMERALS)

_WORD = re.compile(r"[^\W\d_]+")
_STARTS = np.array(list(SCRIPTS))


def find_words(text: str) -> list[str]:
    """The runs of letters of a text, in lower case.

    Numerals are blanked out first, where there are any: a pattern that lists them all takes ten times as long.
    """
    text = text.lower()
    if not text.isascii() and not _NUMERALS.keys().isdisjoint(text):
        text = text.translate(_WITHOUT_NUMERALS)
    return _WORD.findall(text)


class Words:
    """The distinct words of some texts, with the hashed runs of one to three letters of each."""

    def __init__(self, texts: list[str | None]):
        found = [find_words(x) if x else [] for x in texts]
        self.sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.which, distinct = pd.factorize(np.fromiter((w for own in found for w in own), object, self.sizes.sum()))
        padded = "".join(f" {w} " for w in distinct)
        chars = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
        lengths = np.fromiter(map(len, distinct), np.int64, len(distinct)) + 2
        first = np.cumsum(lengths) - lengths
        self.script = np.searchsorted(_STARTS, chars[first + 1], side="right") - 1 if len(distinct) else first
        one = mixed(chars + np.uint64(1))
        two = mixed(one[:-1] + np.uint64(3) * one[1:])
        three = mixed(two[:-1] + np.uint64(5) * one[2:])
        word = np.repeat(np.arange(len(distinct)), lengths)
        features, owner = [], []
        for runs, n in ((one, 1), (two, 2), (three, 3)):
            inside = word[:len(runs)] == word[n - 1:]
            features.append(runs[inside] % np.uint64(FEATURES))
            owner.append(word[:len(runs)][inside])
        self.features, self.owner = np.concatenate(features).astype(np.int64), np.concatenate(owner)

    def scores(self, model: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Log-probability of each distinct word in each language; languages not seen in its script are ruled out."""
        n = len(self.script)
        scores = np.stack([np.bincount(self.owner, weights[self.features], n) for weights in model], axis=1)
        candidates = known[:, self.script].T
        return np.where(candidates | ~candidates.any(axis=1, keepdims=True), scores, -1e4)


def label_words(scores: np.ndarray, sizes: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word; all texts advance together, one word at a time."""
    order = np.argsort(-sizes, kind="stable")
    first = (np.cumsum(sizes) - sizes)[order]
    still = len(sizes) - np.cumsum(np.bincount(sizes, minlength=1)) if len(sizes) else sizes
    came_from = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    value = np.zeros((len(sizes), scores.shape[1]))
    for step in range(int(sizes.max(initial=0))):
        at = first[:still[step]] + step
        before = value[:still[step]]
        best = before.argmax(axis=1)
        switched = before[np.arange(len(at)), best][:, None] - penalty
        came_from[at] = np.where(before >= switched, own, best[:, None])
        value[:still[step]] = np.maximum(before, switched) + scores[at]
    labels = np.zeros(len(scores), np.int16)
    now = value.argmax(axis=1).astype(np.int16)
    for step in range(int(sizes.max(initial=0)) - 1, -1, -1):
        at = first[:still[step]] + step
        labels[at] = now[:still[step]]
        now[:still[step]] = came_from[at, labels[at]]
    return labels


class LanguageModel:
    """Letter-run statistics of the languages of some labelled documents."""

    def __init__(self, languages: list[str], counts: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        self.weights = np.log((counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * FEATURES))
        self.known = scripts > 0.001 * scripts.sum(axis=1, keepdims=True)

    @classmethod
    def fit(cls, labelled: DataFrame, sample: int = TRAINING_TEXTS) -> LanguageModel:
        """Learns from documents (text, lang): about ``sample`` different texts of each language, chosen by hash.

        Languages with fewer texts are learned from all, and copies count once.
        Rows without a text or language teach nothing.  The table of languages
        and letter runs is bounded by their numbers, not by the corpus.
        """
        labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
        texts = {row.lang: row.n for row in labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
        languages = sorted(texts)
        number = {lang: i for i, lang in enumerate(languages)}

        def count(batches):
            totals = np.zeros((len(languages), FEATURES + len(SCRIPTS)), np.int64)
            for batch in slices(batches, "text"):
                words = Words(batch.column("text").to_pylist())
                lang = np.repeat([number[x] for x in batch.column("lang").to_pylist()], words.sizes).astype(np.int64)
                for i in np.unique(lang):
                    times = np.bincount(words.which[lang == i], minlength=len(words.script))
                    totals[i, :FEATURES] += np.bincount(words.features, times[words.owner], FEATURES).astype(np.int64)
                    totals[i, FEATURES:] += np.bincount(words.script, times, len(SCRIPTS)).astype(np.int64)
            i, k = np.nonzero(totals)
            yield pa.record_batch([pa.array(i), pa.array(k), pa.array(totals[i, k])], ["i", "k", "n"])

        shares = labelled.sparkSession.createDataFrame([(x, sample / n) for x, n in texts.items()], "lang string, share double")
        chosen = labelled.join(F.broadcast(shares), "lang").where(
            F.xxhash64("text") / 2.0 ** 64 + 0.5 <= F.col("share")).select("text", "lang").distinct()
        counts = np.zeros((len(languages), FEATURES + len(SCRIPTS)))
        for i, k, n in chosen.mapInArrow(count, "i long, k long, n long").groupBy("i", "k").agg(F.sum("n")).collect():
            counts[i, k] = n
        return cls(languages, counts[:, :FEATURES], counts[:, FEATURES:])


FOUND = "struct<lang_pred:string,score:double,spans:array<struct<lang:string,words:bigint>>,readable:boolean>"


def with_languages(docs: DataFrame, model: LanguageModel, name: str) -> DataFrame:
    """``docs`` with what ``identify_languages`` tells of each text in a column ``name``, in one pass without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("lang", pa.string()), ("words", pa.int64())])

    def identify(batches):
        model = shared.value
        names = pa.array([*model.languages, "und"])
        for batch in slices(batches, "text"):
            words, n = Words(batch.column("text").to_pylist()), len(model.languages)
            sizes = words.sizes if n else words.sizes * 0
            labels = label_words(words.scores(model.weights, model.known)[words.which], sizes) if sizes.any() else sizes[:0]
            text = np.repeat(np.arange(len(sizes)), sizes)
            votes = np.bincount(text * max(n, 1) + labels, minlength=len(sizes) * max(n, 1)).reshape(len(sizes), max(n, 1))
            pred = np.where(sizes > 0, votes.argmax(axis=1), n)
            starts = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
            spans = pa.StructArray.from_arrays(
                [names.take(pa.array(labels[starts])), pa.array(np.diff(starts, append=len(text)))], fields=list(span))
            ends = np.cumsum(np.bincount(text[starts], minlength=len(sizes)))
            in_script = (model.known.any(axis=0) | (n == 0))[words.script][words.which]
            readable = np.bincount(np.repeat(np.arange(len(sizes)), words.sizes), in_script, len(sizes)) > 0
            found = pa.StructArray.from_arrays(
                [names.take(pa.array(pred)), pa.array(votes.max(axis=1) / np.maximum(sizes, 1)),
                 pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), spans), pa.array(readable)],
                ["lang_pred", "score", "spans", "readable"])
            yield pa.record_batch([*batch.columns, found], [*batch.schema.names, name])

    return docs.mapInArrow(identify, StructType([*docs.schema.fields, StructField(name, DataType.fromDDL(FOUND))]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score, spans (lang, words) and readable of every document.

    lang_pred is the language of most words and score their share; of languages
    with equally many words, the first in alphabetical order is taken.  It is
    ``und``, with score 0 and no spans, for a text that is null or has no
    letter, and for every text if the model knows no language.  readable says
    whether any word is in a script of a known language, or whether there is any
    word if none is known; other words get the language that is nearest by their
    letters.  Repeated rows come out as often as they went in.
    """
    return with_languages(docs.select(F.col("doc_id").cast("long"), "text"), model, "found").select("doc_id", "found.*")


def held_out(doc_id: Column) -> Column:
    """Whether a document serves for testing only: a third of all, by checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def label_readable(docs: DataFrame) -> DataFrame:
    """``docs`` without texts that have no word in any known language; a missing ``lang`` is filled in.

    Languages are learned from the labelled documents.  Without any label,
    every text with a word stays, and ``lang`` stays null.
    """
    name = "_" * (1 + max(map(len, docs.columns)))  # longer than any other column's name
    found = with_languages(docs, LanguageModel.fit(docs), name).where(F.col(name)["readable"])
    label = F.nullif(F.col(name)["lang_pred"], F.lit("und"))
    return found.withColumn("lang", F.coalesce("lang", label)).select(docs.columns)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = LanguageModel.fit(docs.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(False))))
    return identify_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")
