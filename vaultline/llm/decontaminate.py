"""Benchmark passages in a corpus, found by q-gram lemma filtering.

A passage of w characters with at most e edits shares at least
w + 1 - q * (e + 1) runs of q characters with the original, and all of them lie
on diagonals at most e apart.  Where an item and a text share enough runs in an
overlapping band of diagonals and in a span of w characters, alignment verifies
the passages of the item that hold the span.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import mixed, slices

PASSAGE_CHARS = 100
EDIT_SHARE = 0.1

#: Least characters of an item, and the length of the runs by which it is found.  Within its edits an item keeps at
#: least one such run.  Shorter items are looked for as whole words, without edits.
RUNS = {12: 6, 40: 8}

#: Characters of benchmark text that are searched for in one pass over the corpus.
BLOCK_CHARS = 20_000_000

#: Shared runs, and passages, that are looked at together.
BLOCK_RUNS, BLOCK_PASSAGES = 4_000_000, 2_000

_BITS = 22

#: Stands between texts; a passage that crossed it would exceed its edits.
_BREAK = "\n" * (int(EDIT_SHARE * PASSAGE_CHARS) + 1)


def plain(texts: pa.Array) -> pa.Array:
    """Lower-case texts with one space for each run of anything but letters and digits."""
    return pc.utf8_trim_whitespace(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN]+", " "))


def _chars(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def qgrams(chars: np.ndarray, q: int) -> np.ndarray:
    """A hash of each run of ``q`` characters, five to eight."""
    one = chars.astype(np.uint64)
    if len(one) < q:
        return one[:0]
    four = one[:-3] * np.uint64(0x1000003) ** np.uint64(3)
    for i in (1, 2, 3):
        four += one[i:len(one) - 3 + i] * np.uint64(0x1000003) ** np.uint64(3 - i)
    four = mixed(four)
    return mixed(four[:4 - q] + np.uint64(3) * four[q - 4:])


class PassageIndex:
    """The runs of a block of benchmark items, which lie one after the other on a line."""

    def __init__(self, items: list[tuple[int, str]], q: int):
        self.q = q
        chars = [_chars(text) for _, text in items]
        self.items = [item for item, _ in items]
        self.line = np.concatenate([*chars, np.zeros(PASSAGE_CHARS, np.uint32)])
        sizes = np.array([len(x) for x in chars], np.int64)
        self.first = np.cumsum(sizes) - sizes
        self.width = np.minimum(sizes, PASSAGE_CHARS)
        self.last = self.first + sizes - self.width
        self.budget = (EDIT_SHARE * self.width).astype(np.int64)
        self.least = np.maximum(1, self.width + 1 - q * (self.budget + 1))
        grams = np.concatenate([np.zeros(0, np.uint64), *(qgrams(x, q) for x in chars)])
        runs = np.maximum(0, sizes - q + 1)
        of = np.repeat(np.arange(len(items)), runs)
        at = np.arange(len(grams)) + np.repeat(self.first - np.cumsum(runs) + runs, runs)
        order = np.argsort(grams, kind="stable")
        self.of, self.at = of[order], at[order]
        self.grams, self.start, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << _BITS, bool)
        self.seen[self.grams >> np.uint64(64 - _BITS)] = True

    def candidates(self, chars: np.ndarray):
        """Items, the first and last place where a passage may begin on the line, and how far on it begins in ``chars``."""
        grams = qgrams(chars, self.q)
        place = np.flatnonzero(self.seen[grams >> np.uint64(64 - _BITS)])
        if not len(place) or not len(self.grams):
            return
        known = np.minimum(np.searchsorted(self.grams, grams[place]), len(self.grams) - 1)
        hit = self.grams[known] == grams[place]
        place, known = place[hit], known[hit]
        total, low = np.cumsum(self.count[known]), 0
        while low < len(place):
            high = max(low + 1, int(np.searchsorted(total, total[low] + BLOCK_RUNS)))
            # Passages that begin in this part may end in the next.
            end = int(np.searchsorted(place, place[high - 1] + 2 * PASSAGE_CHARS))
            yield self._dense(place[low:end], known[low:end])
            low = high

    def _dense(self, place: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, ...]:
        count, size = self.count[known], len(self.line)
        each = np.arange(count.sum()) + np.repeat(self.start[known] - np.cumsum(count) + count, count)
        item, at = self.of[each], self.at[each]
        band = (np.repeat(place, count) - at + size) // (self.budget + 1)[item]
        # Most bands hold few runs; sums in a table of cells, which bands may share, rule them out.
        cells = 1 << min(_BITS, len(band).bit_length() + 2)
        cell = (item * 0x9E3779B1 + band) & (cells - 1)
        runs = np.bincount(cell, minlength=cells)
        both = runs + np.roll(runs, -1)
        some = np.maximum(both, np.roll(both, 1))[cell] >= self.least[item]
        band, at = band[some], at[some]
        band, at = np.divmod(np.unique(np.concatenate([band * size + at, (band - 1) * size + at])), size)
        item = np.searchsorted(self.last + self.width, at, side="right")
        until = np.arange(len(at)) + self.least[item] - 1
        inside = until < len(at)
        until = np.where(inside, until, 0)
        fits = inside & (band[until] == band) & (item[until] == item) & (at[until] - at <= self.width[item] - self.q)
        band, item, at, until = band[fits], item[fits], at[fits], at[until[fits]]
        new = (np.diff(band, prepend=-2) != 0) | (np.diff(item, prepend=-2) != 0)
        ends = np.roll(new, -1)
        item, band = item[new], band[new]
        return (item, np.maximum(self.first[item], until[new] + self.q - self.width[item]), np.minimum(self.last[item], at[ends]),
                band * (self.budget + 1)[item] - size)

    def _nearest(self, chars, item, begin, end, shift, way: int):
        """The first passage within its edits from ``begin`` to ``end``: which candidate, its begin, its end in ``chars``, edits.

        Moving a passage by one character changes its edits by one at most, so
        the excess over the budget tells how many passages can be skipped.
        """
        found, left, begin = [], np.arange(len(item)), begin.copy()
        reach = np.arange(PASSAGE_CHARS + 4 * int(EDIT_SHARE * PASSAGE_CHARS) + 2)
        while len(left):
            excess = np.zeros(len(left), np.int64)
            for low in range(0, len(left), BLOCK_PASSAGES):
                some = left[low:low + BLOCK_PASSAGES]
                of = item[some]
                start = begin[some] + shift[some] - self.budget[of]
                places = start + reach[:, None]
                region = np.where((places >= 0) & (places < len(chars)), chars[np.clip(places, 0, len(chars) - 1)], 0)
                edits, ends = fewest_edits(self.line[begin[some] + np.arange(PASSAGE_CHARS)[:, None]], self.width[of], region)
                excess[low:low + BLOCK_PASSAGES] = edits - self.budget[of]
                good = edits <= self.budget[of]
                found.append(np.stack([some, begin[some], start + ends, edits])[:, good])
            begin[left] += way * excess
            left = left[(excess > 0) & (way * begin[left] <= way * end[left])]
        return np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)

    def matches(self, chars: np.ndarray):
        """(item, start, end, edits) of the first and last passage within its edits of each stretch of ``chars`` like an item."""
        for item, low, high, shift in self.candidates(chars):
            which, begin, *_ = first = self._nearest(chars, item, low, high, shift, 1)
            last = self._nearest(chars, item[which], high[which], begin, shift[which], -1)
            last[0] = which[last[0]]
            for own, _, end, edits in np.concatenate([first, last], axis=1).T.tolist():
                yield self.items[item[own]], max(0, end - int(self.width[item[own]])), end, edits


def fewest_edits(passages: np.ndarray, sizes: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edits between each passage and the part of its region most like it, and where that part ends.

    Passages and regions are columns; ``sizes`` says how much of each passage counts.
    """
    steps = np.arange(len(regions) + 1, dtype=np.int16)[:, None]
    costs = np.zeros((len(regions) + 1, len(sizes)), np.int16)
    edits, ends = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in range(1, int(sizes.max(initial=0)) + 1):
        new = costs + np.int16(1)
        new[0] = i
        np.minimum(new[1:], costs[:-1] + (regions != passages[i - 1]), out=new[1:])
        costs = np.minimum.accumulate(new - steps, axis=0) + steps
        done = sizes == i
        if done.any():
            edits[done], ends[done] = costs[:, done].min(axis=0), costs[:, done].argmin(axis=0)
    return edits, ends


def whole_phrases(text: str, items: dict[str, list[int]]) -> Iterator[tuple[int, int, int]]:
    """(item, start, end) of the items that stand in ``text`` as whole words."""
    words = text.split(" ")
    starts = np.cumsum([0, *(len(w) + 1 for w in words)]).tolist()
    for n in {phrase.count(" ") + 1 for phrase in items}:
        for i in range(len(words) - n + 1):
            for item in items.get(" ".join(words[i:i + n]), ()):
                yield item, starts[i], starts[i + n] - 1


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, shortest: int = 1) -> DataFrame:
    """doc_id, item_id, start, end and edits of each benchmark item found in a document.

    An item counts as found when any 100 of its characters in a row, or all of
    a shorter item, stand in the text with at most 10 percent of edits.  Items
    of fewer than twelve characters must stand there unchanged, as whole words;
    those of fewer than ``shortest`` are not looked for.
    Case and punctuation do not matter.  start and end count characters of the text
    without them, and span all that was found of the item.  Null texts, and
    items without a letter or digit, match nothing.  A large benchmark is
    searched for in blocks, with a pass over the corpus for each.
    """
    spark, names = docs.sparkSession, ["doc_id", "item_id", "start", "end", "edits"]
    blocks = 1 + (benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    parts = []
    for block in range(blocks):
        own = benchmark.where("text is not null").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = own.select(F.col("item_id").cast("long"), "text").collect()
        texts = plain(pa.array([row.text for row in rows], pa.string())).to_pylist()
        shared = spark.sparkContext.broadcast(sorted({(row.item_id, t) for row, t in zip(rows, texts) if len(t) >= shortest}, key=str))

        def search(batches, shared=shared):
            least = [*RUNS, float("inf")]
            groups = [([x for x in shared.value if low <= len(x[1]) < high], RUNS[low]) for low, high in zip(least, least[1:])]
            indexes = [PassageIndex(items, q) for items, q in groups if items]
            phrases: dict[str, list[int]] = {}
            for item, phrase in shared.value:
                if len(phrase) < least[0]:
                    phrases.setdefault(phrase, []).append(item)
            for batch in slices(batches, "text"):
                found: dict[tuple[int, int], tuple[int, int, int]] = {}
                texts = plain(batch.column("text").fill_null("")).to_pylist()
                ends = np.cumsum([len(x) + len(_BREAK) for x in texts])
                chars = _chars(_BREAK.join(texts))
                for item, start, end, edits in chain.from_iterable(index.matches(chars) for index in indexes):
                    row = int(np.searchsorted(ends, (start + end) // 2, side="right"))
                    before = int(ends[row]) - len(texts[row]) - len(_BREAK)
                    a, b, e = found.get((row, item), (1 << 62, 0, 1 << 62))
                    found[row, item] = min(a, max(0, start - before)), max(b, end - before), min(e, edits)
                for row, text in enumerate(texts if phrases else []):
                    for item, start, end in whole_phrases(text, phrases):
                        found[row, item] = min(start, found.get((row, item), (start,))[0]), end, 0
                keys = batch.column("doc_id").to_pylist()
                rows = [(keys[row], item, *span) for (row, item), span in found.items()]
                yield pa.record_batch([pa.array([r[k] for r in rows], pa.int64()) for k in range(5)], names)

        parts.append(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            search, "doc_id long, item_id long, start long, end long, edits long"))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage.

    Items of fewer than twelve characters, such as a single common word, tell no
    leak from chance and cost no document.
    """
    found = benchmark_passages(docs, benchmark, min(RUNS)).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and where."""
    return benchmark_passages(spark.read.parquet(f"{source_dir}/documents.parquet"),
                              spark.read.parquet(f"{source_dir}/benchmark.parquet"))
