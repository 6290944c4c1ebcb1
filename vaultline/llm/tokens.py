"""Token ids of whole texts, with each distinct word encoded once."""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

#: Words that one Python worker remembers, at about 200 bytes each, before it starts anew.
CACHE_WORDS = 400_000

#: Texts handed to the tokenizer in one call, whose results take far more memory than their ids.
ENCODED_TOGETHER = 1_000

#: Words of letters joined to one text for the tokenizer, which spends more on a text than on a word.
JOINED_WORDS = 50

#: Marks that end a word's letters and are encoded apart from them.
_MARKS = ".,;:!?*#$%&|)"

_GAP = re.compile(r"\s\s")
_SINGLE = re.compile(r"(?<=\S) (?=\S)")


def _led(word: str) -> str:
    """A word with what stood before it: its own line end, or a space."""
    return word if word.startswith("\n") else " " + word


class TextEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Byte-level and word-level BPE split a text into words before merging, and
    never join what stands on both sides of a single space between two visible
    characters.  So a text is cut there, each distinct `` word`` is encoded
    once and its ids are looked up afterwards.  Nor do they join letters with
    the marks after them, so `` word,`` takes the ids of `` word``.  A single
    line end is such a cut too; it stays with the word after it.
    Tokenizers that merge across spaces are not suitable.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.cache: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}
        #: Whether an id ends a word, or, where the vocabulary has no word ends, starts one after a space or line end.
        self.word_end = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.bounds = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, i in vocabulary.items():
            self.bounds[i] = token.endswith(self.word_end) if self.word_end else token[:1] in ("\u0120", "\u010a")

    def _ids(self, texts: list[str]) -> list[bytes]:
        ids = []
        for start in range(0, len(texts), ENCODED_TOGETHER):
            found = self.tokenizer.encode_batch_fast(texts[start:start + ENCODED_TOGETHER], add_special_tokens=False)
            ids += [array("I", e.ids).tobytes() for e in found]
        return ids

    def _letter_word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of words of letters only, each with the space or line end before it.

        The ids of many joined words are cut where a word ends or starts.  When
        there are more cuts than words, as after a letter that lower case turns
        into two characters, these words are encoded one by one.
        """
        ids = []
        groups = [words[start:start + JOINED_WORDS] for start in range(0, len(words), JOINED_WORDS)]
        for group, joined in zip(groups, self._ids(["".join(map(_led, group)) for group in groups])):
            at = np.flatnonzero(self.bounds[np.frombuffer(joined, "<u4")])
            if len(at) != len(group):
                ids += self._ids(list(map(_led, group)))
                continue
            cuts = (4 * at + 4).tolist() if self.word_end else [*(4 * at[1:]).tolist(), len(joined)]
            ids += [joined[a:b] for a, b in zip([0, *cuts], cuts)]
        return ids

    def _learn(self, words: set[str]) -> None:
        stems = {word: stem for word in words
                 if len(stem := word.rstrip(_MARKS)) < len(word) and stem[-1:].isalpha()}
        new = (words - stems.keys()).union(stems.values()).difference(self.cache)
        letters = [word for word in new if word.removeprefix("\n").isalpha()]
        self.cache.update(zip(letters, self._letter_word_ids(letters)))
        others = list(new.difference(letters))
        self.cache.update(zip(others, self._ids(list(map(_led, others)))))
        tails = list({word[len(stem):] for word, stem in stems.items()}.difference(self.marks))
        self.marks.update(zip(tails, self._ids(tails)))
        for word, stem in stems.items():
            self.cache[word] = self.cache[stem] + self.marks[word[len(stem):]]

    def encode(self, texts: list[str | None], end: bytes = b"") -> list[bytes]:
        """Ids as little-endian unsigned 32-bit integers, with ``end`` appended; null counts as empty."""
        if len(self.cache) > CACHE_WORDS:
            self.cache.clear()
            self.marks.clear()
        cut = [(_SINGLE.split(x) if _GAP.search(x) else x.replace("\n", " \n").split(" "))
               for x in (x or "" for x in texts)]
        firsts = self._ids([words.pop(0) for words in cut])
        self._learn(set().union(*cut).difference(self.cache))
        find = self.cache.__getitem__
        return [first + b"".join(map(find, words)) + end for first, words in zip(firsts, cut)]


_encoders: dict[int, TextEncoder] = {}


def encoder(tokenizer_json: str) -> TextEncoder:
    """The worker's encoder, kept between tasks so that known words stay known."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(tokenizer_json)
    return _encoders[key]
