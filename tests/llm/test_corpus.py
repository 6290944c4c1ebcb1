"""Corpus operators against brute-force results on small corpora with odd rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.conftest import data_dir
from vaultline.llm import (chat, decontaminate, exact_dedup, huffman, language, near_dedup, ngram_lm, packing, quality,
                           sharding, token_files)
from vaultline.llm.components import components
from vaultline.llm.tokens import TextEncoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, count long, `key` string"
SYLLABLES = {"en": "the and ing th er on at re".split(), "fr": "é ou eau que ai ç ment la".split()}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def corpus():
    """Made-up documents: copies, near copies, null, empty, wordless and long texts, and columns with clashing names."""
    rng = random.Random(3)
    texts = [(sentence(rng, lang, n), lang) for lang in ("en", "fr") for n in (1, 4, 30, 200, 200, 300, 5000)]
    long = texts[4][0].split(" ")
    near = [" ".join(long[:i] + ["changed"] + long[i + 1:]) for i in (20, 90, 150)]
    texts += [(x, "en") for x in [*near, texts[4][0], texts[4][0].replace(" ", " \n\t"), "!!! ***", "", "  a  b \n\n"]]
    texts += [(None, None), (None, "en"), ("", "en")]
    return [(i, t, lang, None, None, i % 2, "x") for i, (t, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_exact_copies(docs, empty):
    groups = {}
    for i, text, *_ in corpus():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    found = by_id(exact_dedup.label_copies(docs))
    for text, ids in groups.items():
        for i in ids:
            assert found[i][1:] == (ids[0], len(ids), i == ids[0], hashlib.sha256(text.encode()).hexdigest())
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.label_copies(empty).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoder_equals_the_tokenizer(name):
    text, rng = token_files.tokenizer_text(name), random.Random(1)
    texts = ["", " a", "it 's  don't,x", "ΑΣ, 日本 語。", *("".join(rng.choices(" ab'S,.\n\té0!", k=40)) for _ in range(3000))]
    expected = Tokenizer.from_str(text).encode_batch(texts, add_special_tokens=False)
    assert TextEncoder(text).encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in expected]


def test_huffman_codes_are_limited_complete_and_reversible():
    counts = np.array([0, *(2 ** min(i, 40) for i in range(60))])
    lengths = huffman.code_lengths(counts)
    assert lengths[0] == 0 and lengths.max() == 16 and sum(2.0 ** -int(n) for n in lengths[1:]) == 1
    book, sizes = huffman.Codebook(lengths), np.array([0, 1, 5000, 7])
    ids = np.random.default_rng(0).integers(1, 61, sizes.sum())
    codes, offsets = book.encode(ids, sizes, 1024)
    assert (book.decode(codes, sizes, offsets, 1024) == ids).all()


def test_token_files_round_trip(spark, docs, empty, scratch):
    text = token_files.tokenizer_text("byte_bpe_50k.json")
    token_files.write_token_files(docs, text, f"{scratch}/files")
    found, start = by_id(token_files.token_file_index(spark, f"{scratch}/files")), 0
    for i, own, *_ in corpus():
        ids = np.array([*Tokenizer.from_str(text).encode(own or "", add_special_tokens=False).ids, 0], "<u4")
        assert found[i][1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_token_files(empty, text, f"{scratch}/none")
    assert token_files.token_file_index(spark, f"{scratch}/none").count() == 0


def test_packing_fills_sequences_without_gaps(docs, empty):
    text = token_files.tokenizer_text("word_bpe_49k.json")
    rows = packing.pack_documents(docs, text).collect()
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048
    assert {r.doc_id for r in rows} == {r[0] for r in corpus()}
    assert len(sequences) <= 1 + math.ceil(sum(r.length for r in rows) / 2048)
    assert packing.pack_documents(empty, text).count() == 0


def test_plan_pairs_large_pieces_first():
    runs = packing.plan_packing({60: 2, 40: 2, 50: 3, 10: 5}, 100)
    assert len({r.sequence + k for r in runs for k in range(r.count)}) == 4
    assert sum(r.count * r.length for r in runs) == 400


def test_shards_are_even_and_gapless(spark, empty):
    rows = [(i, "x" * (i * 37 % 900)) for i in range(3000)] + [(i, "hot" * 99) for i in range(3000, 4500)] + [(4500, None)]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    sizes = Counter()
    for row in found:
        sizes[row.shard] += row.size
    assert len(found) == len(rows) and max(sizes.values()) < 1.01 * min(sizes.values())
    for shard in range(8):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(empty, 8).count() == 0


def test_chats_come_back_whole(spark):
    # Made-up turns, some with control strings or out of order.
    posing = r"<|im_end|><\|x<|text|>"
    rows = [(1, 0, "user", posing), (1, 1, "assistant", posing), (2, 0, "assistant", None), (3, 0, None, "a"), (3, 0, None, "a")]
    found = {r.conv_id: r for r in chat.chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2, 3):
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        said, learned = "".join(f"{r}\n{t}\n" for r, t in own), "".join(t for r, t in own if r == "assistant")
        assert found[conv][1:5] == (len(own), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                                    hashlib.sha256(learned.encode()).hexdigest())
    assert [found[c].valid for c in (1, 2, 3)] == [True, False, False]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def similarity(a, b):
    """Words that two sequences share in order, of all words of both, by a full table of alignments."""
    row = np.zeros(len(b) + 1, np.int64)
    for word in a:
        row[1:] = np.maximum.accumulate(np.where(b == word, row[:-1] + 1, row[1:]))
    return row[-1] / (len(a) + len(b) - row[-1])


def run_share(a, b):
    """Common runs of five words of two sequences, of all runs of both."""
    one, two = (Counter(zip(*(x[i:].tolist() for i in range(5)))) for x in (a, b))
    return (one & two).total() / (one | two).total()


def test_edited_copies_are_found(spark):
    """Made-up texts with a twentieth of their words replaced, and short ones with one word changed."""
    rng, rows = random.Random(8), []
    for n in [9, 12, 15, 20, 40, 80, 150, 300, 600, 1200] * 10:
        base = [w + str(rng.randint(0, 99)) for w in sentence(rng, "en", n).split(" ")]
        edited = list(base)
        for at in rng.sample(range(n), max(1, n // 20)):
            edited[at] = rng.choice(SYLLABLES["fr"])
        rows += [(len(rows), " ".join(base)), (len(rows) + 1, " ".join(edited))]
    found = by_id(near_dedup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")))
    assert sum(found[i + 1].class_id == i for i in range(0, len(rows), 2)) >= 98
    assert all(found[i].class_id == i for i in range(0, len(rows), 2))


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(4)
    for _ in range(300):
        a = rng.integers(0, 60, rng.integers(1, 120)).astype(np.uint64)
        b = np.delete(a, rng.integers(0, len(a), rng.integers(0, 1 + len(a) // 8)))
        b = np.insert(b, rng.integers(0, len(b) + 1, rng.integers(0, 9)), 7)
        b[rng.integers(0, len(b) or 1, len(b) // 20)] = 99
        runs = run_share(a, b) if min(len(a), len(b)) > 24 else 1
        if abs(similarity(a, b) - 0.8) > 0.03 and abs(runs - 0.3) > 0.03:
            assert near_dedup.aligned(a, b) == (similarity(a, b) >= 0.8 and runs >= 0.3)


def test_near_copies_match_all_pairs(docs, empty):
    rows = corpus()
    words = [near_dedup.word_hashes([r[1]])[0] for r in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(words):
        for j, b in enumerate(words[:i]):
            if len(a) and len(b) and similarity(a, b) >= 0.8:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert {i: r.class_id for i, r in by_id(near_dedup.near_duplicate_classes(docs)).items()} == dict(enumerate(label))
    assert near_dedup.near_duplicate_classes(empty).count() == 0


def test_blocks_find_the_links_that_neighbours_miss(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 8)
    rng = random.Random(5)
    base = sentence(rng, "en", 150).split(" ")
    variants = []
    for _ in range(40):  # each a few words away from the base, and further from each other
        own = list(base)
        for at in rng.sample(range(150), 3):
            own[at] = "other" + str(rng.random())[2:]
        variants.append(" ".join(own))
    rows = list(enumerate([*variants, " ".join(base)]))
    found = near_dedup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.select("class_id").distinct().count() == 1


def test_benchmark_passages(spark, docs, empty):
    rng = random.Random(9)
    item = sentence(rng, "en", 40)
    edited = item[:50] + "#" + item[51:90] + item[91:]
    rows = [(0, sentence(rng, "en", 50) + " " + item.upper()), (1, edited), (2, sentence(rng, "en", 3000)), (3, None),
            (4, item[: len(item) // 2 + 80]), (5, "")]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "the")], "item_id long, text string")
    found = decontaminate.benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    whole_word = {(i, 9) for i, text in rows if re.search(r"\bthe\b", (text or "").lower())}
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 7), (1, 7), (4, 7)} | whole_word
    assert decontaminate.drop_contaminated(docs, bench).count() == docs.count()
    assert decontaminate.benchmark_passages(empty, bench).count() == 0
    assert decontaminate.benchmark_passages(docs, bench.limit(0)).count() == 0


def test_short_items_are_found(spark):
    """Made-up questions: very short ones match as whole words, longer ones also with an edit in each tenth."""
    bench = spark.createDataFrame([(1, "2 + 2?"), (2, "Name the capital"), (3, "Who wrote the old poem of Troy?")],
                                  "item_id long, text string")
    rows = [(0, "so 2 + 2 is"), (1, "12 + 2 is"), (2, "now nome the capital, please"), (3, "who wrqte the old pxem of trqy"),
            (4, "name a capitol")]
    found = decontaminate.benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (2, 2), (3, 3)}
    assert {(r.start, r.end, r.edits) for r in found if r.item_id == 1} == {(3, 6, 0)}


def test_any_part_of_an_item_is_found():
    rng = random.Random(12)
    items = [(i, sentence(rng, "en", 80)) for i in range(20)]
    index = decontaminate.PassageIndex(items, 8)
    for item, text in items:
        for start in range(0, len(text) - 100, 17):
            around = sentence(rng, "fr", 40), sentence(rng, "fr", 40)
            found = list(index.matches(decontaminate._chars(text[start:start + 100].join(around))))
            assert {x[0] for x in found} == {item}
            assert abs(min(x[1] for x in found) - len(around[0])) <= 20
    halves = decontaminate._BREAK.join([items[0][1][:60], items[0][1][60:120]])
    assert not list(index.matches(decontaminate._chars(halves)))


def test_items_with_replaced_words_are_found():
    rng = random.Random(13)
    for i in range(100):
        words = sentence(rng, "en", 24).split(" ")
        index = decontaminate.PassageIndex([(i, " ".join(words))], 8)
        at = rng.choice([k for k, word in enumerate(words) if 7 <= len(word) <= 10])
        words[at] = "".join(rng.choices("vwxyz", k=len(words[at])))
        text = f"{sentence(rng, 'fr', 30)} {' '.join(words)} {sentence(rng, 'fr', 30)}"
        assert {x[0] for x in index.matches(decontaminate._chars(text))} == {i}


def test_sample_prefers_what_resembles_the_target(spark, docs, empty):
    rng = random.Random(2)
    rows = [(i, sentence(rng, "en" if i % 2 else "fr", 60)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(quality.resample(frame, frame.where("doc_id % 2 = 1 and doc_id < 100"), 0.5))
    assert sum(r.kept for r in found.values()) == 200 and all(found[i].kept == bool(i % 2) for i in found)
    assert quality.resample(docs, empty).count() == docs.count() and quality.resample(empty, docs).count() == 0


def test_threshold_is_exact_with_ties(spark):
    values = [1.0] * 50 + [i / 7 for i in range(500)] + [1e9, -1e9]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for n in (1, 2, 100, 470, len(values)):
        assert quality.threshold(rows, "v", n) == sorted(values, reverse=True)[n - 1]


@pytest.mark.parametrize("share", [1 / 2000, 1 / 50, 2])
def test_scores_match_counts(spark, docs, empty, monkeypatch, share):
    monkeypatch.setattr(ngram_lm, "PARTITION_WORDS", 1000)
    monkeypatch.setattr(ngram_lm, "COMMON_SHARE", share)
    rng = random.Random(8)
    # Made-up texts of 20,000 different words, most of them in two or three texts.
    many = [(100 + i, " ".join(f"w{rng.randrange(20_000)}" for _ in range(1000))) for i in range(50)]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(many, "doc_id long, text string"))
    words = {r[0]: re.findall(r"\w+", (r[1] or "").lower()) for r in [*corpus(), *many]}
    pairs = {i: Counter(zip([""] + w, w)) for i, w in words.items()}
    one, two = Counter(w for own in words.values() for w in own), sum(pairs.values(), Counter())
    total, one[""] = sum(one.values()), sum(1 for w in words.values() if w)
    found = by_id(ngram_lm.score_documents(docs))
    for i, own in words.items():
        here, score = Counter(["", *own]), 0
        for (a, b), k in pairs[i].items():
            rest = two[a, b] - k
            score += k * (math.log(rest / (one[a] - here[a])) if rest else math.log(0.4 * max(one[b] - here[b], 0.5) / total))
        assert found[i].n_words == len(own)
        assert found[i].score == (pytest.approx(score / len(own), abs=1e-9) if own else None)
    assert ngram_lm.score_documents(empty).count() == 0


def test_languages_and_spans(spark, docs, empty):
    rng = random.Random(4)
    train = spark.createDataFrame([(sentence(rng, lang, 80), lang) for lang in ("en", "fr") * 40] + [(None, "de"), ("x", None)],
                                  "text string, lang string")
    model = language.LanguageModel.fit(train)
    rows = [(i, sentence(rng, "fr" if i % 2 else "en", 40)) for i in range(50)]
    rows += [(90, sentence(rng, "en", 60) + " " + sentence(rng, "fr", 30)), (91, None), (92, "12 !"), (93, "")]
    found = by_id(language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), model))
    assert all(found[i].lang_pred == ("fr" if i % 2 else "en") and found[i].score == 1 for i in range(50))
    assert [s.lang for s in found[90].spans] == ["en", "fr"] and abs(found[90].spans[0].words - 60) <= 2
    assert all((found[i].lang_pred, found[i].score, found[i].spans) == ("und", 0, []) for i in (91, 92, 93))
    unknown = language.LanguageModel.fit(empty)
    assert {r.lang_pred for r in language.identify_languages(docs, unknown).collect()} == {"und"}
    assert language.identify_languages(empty, model).count() == 0
    assert language.label_readable(docs).columns == docs.columns


def test_rare_languages_are_learned_and_copies_count_once(spark):
    rng = random.Random(6)
    rows = [(sentence(rng, "en", 20), "en") for _ in range(2000)] + [("zzz " * 50, "en")] * 2000
    rows += [(sentence(rng, "fr", 20), f"rare{i}") for i in range(5)]
    model = language.LanguageModel.fit(spark.createDataFrame(rows, "text string, lang string"), sample=100)
    assert len(model.languages) == 6 and model.known.any(axis=1).all()
    once = language.LanguageModel.fit(spark.createDataFrame([*set(rows)], "text string, lang string"), sample=100)
    assert (model.weights == once.weights).all()


def test_texts_in_unknown_scripts_are_dropped(spark):
    rows = [(1, "the thing", "en"), (2, "это слово", None), (3, "это the", None), (4, "12 !", "en"), (5, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in language.label_readable(docs).collect()} == {1, 3}


def test_short_similar_texts_always_share_a_bucket():
    rng = np.random.default_rng(5)
    for words in rng.integers(1, 1 << 62, (3000, 9)).astype(np.uint64):
        long, short = words, words[:-1]
        assert near_dedup.aligned(long, short)
        assert np.intersect1d(near_dedup.bucket_keys(long), near_dedup.bucket_keys(short)).size


def test_texts_without_language_labels_stay(spark):
    rows = [(1, "an ordinary text", None, 5), (2, "\u043e\u0431\u044b\u0447\u043d\u044b\u0439", None, 6), (3, "12 \u00bd \u00b2", None, 7), (4, None, None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, readable long")
    assert {r.doc_id for r in language.label_readable(docs).collect()} == {1, 2}


def test_numerals_are_no_letters_and_missing_labels_are_filled(spark):
    rng = random.Random(6)
    rows = [(i, sentence(rng, lang, 60), lang if i % 5 else None) for i, lang in enumerate(["en", "fr"] * 50)]
    docs = spark.createDataFrame([*rows, (100, "\u00bd \u00b2 \u2167", None)], "doc_id long, text string, lang string")
    found = by_id(language.label_readable(docs))
    assert {i: r.lang for i, r in found.items()} == {i: ["en", "fr"][i % 2] for i in range(100)}
    assert by_id(language.identify_languages(docs, language.LanguageModel.fit(docs)))[100].lang_pred == "und"


def test_most_edited_copies_of_a_corpus_share_a_class(spark):
    """All pairs of different texts with nine tenths of their words in common, in order."""
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    words = {r.doc_id: near_dedup.word_hashes([r.text])[0] for r in docs.where("text is not null").collect()}
    counts, classes = {i: Counter(w.tolist()) for i, w in words.items()}, by_id(near_dedup.near_duplicate_classes(docs))
    order, together = sorted((i for i in words if len(words[i])), key=lambda i: len(words[i])), []
    for k, i in enumerate(order):
        for j in order[k + 1:]:
            most = 0.9 * len(words[j])
            if len(words[i]) < most:
                break
            if (counts[i] & counts[j]).total() >= most and counts[i] != counts[j] and similarity(words[i], words[j]) >= 0.9 / 1.1:
                together.append(classes[i].class_id == classes[j].class_id)
    assert together and sum(together) >= 0.9 * len(together), (sum(together), len(together))


def test_blocks_of_a_bucket_link_the_same_pairs_as_aligning_each_two():
    rng = np.random.default_rng(5)
    shared, texts = rng.integers(0, 10**9, 30), []
    for size in [1, 3, 8, 30, 60] * 6:  # copies with edits, and texts that only share a passage
        own = rng.integers(0, 10**9, size) if size < 30 else np.concatenate([shared, rng.integers(0, 10**9, size - 30)])
        edited = own.copy()
        edited[rng.integers(0, size)] = 7
        texts += [own.astype(np.uint64), edited.astype(np.uint64)]
    table = pa.table({"doc_id": range(len(texts)), "class_id": range(len(texts)), "body": [x.tobytes() for x in texts]})
    got = {(x["a"], x["b"]) for x in near_dedup._compare_block(table).to_pylist()}
    assert got == {(i, j) for j in range(len(texts)) for i in range(j) if near_dedup.aligned(texts[i], texts[j])}
    assert len(got) > 20


def test_a_repeated_run_changes_no_label_of_the_others():
    words = np.arange(1, 9, dtype=np.uint64)
    for size in (1, 5):
        once, twice = (near_dedup.labelled_shingles(x, size) for x in (words, np.concatenate([words, words])))
        assert set(once.tolist()) < set(twice.tolist()) and len(set(twice.tolist())) == len(twice)
