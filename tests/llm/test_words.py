import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roomheat.llm import repeated_words, resampling, spelling, words

ID_TYPES = "doc_id long, text string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture
def short_stretches(monkeypatch):
    monkeypatch.setattr(words, "STRETCH_BYTES", 40)


@pytest.mark.parametrize("width", [8, 50])
def test_repeated_words_match_every_window(docs, width):
    rows = [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()]
    first = {}
    for doc_id, text in rows:
        for i in range(len(text) - width + 1):
            window = tuple(text[i:i + width])
            first[window] = min(doc_id, first.get(window, doc_id))
    expected = Counter()
    for doc_id, text in rows:
        gone = set()
        for i in range(len(text) - width + 1):
            if first[tuple(text[i:i + width])] < doc_id:
                gone |= set(range(i, i + width))
        kept = b" ".join(w for i, w in enumerate(text) if i not in gone)
        expected[doc_id, len(text), len(gone), kept] += 1
    found = repeated_words.remove_repeated_words(docs, width).select(
        "row.doc_id", "n_words", "n_removed", "kept").collect()
    assert Counter((*r[:3], bytes(r.kept)) for r in found) == expected


def test_repeated_words_of_odd_rows(spark):
    shared = " ".join("word%d" % n for n in range(60))
    rows = [(None, shared), (5, shared), (5, shared + " more"), (7, shared.replace(" ", "\t\n")),
            (8, None), (9, ""), (10, "x" * 5000)]
    found = repeated_words.remove_repeated_words(spark.createDataFrame(rows, ID_TYPES))
    assert sorted((r.row.doc_id or 0, r.n_words, r.n_removed) for r in found.collect()) == [
        (0, 60, 0), (5, 60, 0), (5, 61, 0), (7, 60, 60), (8, 0, 0), (9, 0, 0), (10, 1, 0)]
    assert repeated_words.remove_repeated_words(spark.createDataFrame([], ID_TYPES)).count() == 0


def test_long_texts_are_read_in_stretches(short_stretches):
    texts = [b"one two three " * 20, b"", b"x" * 300, b"one two three"]
    hashes, first = words.hashed_words(texts)
    assert first.tolist() == [0, 60, 60, 61, 64]
    assert hashes[:3].tolist() == hashes[57:60].tolist() == hashes[61:].tolist()
    scanner = resampling.WordScanner([b"one two"])
    sums, sizes, first = scanner.scan(texts)
    assert first.tolist() == [0, 60, 60, 61, 64]
    assert sums[58:].tolist() == [zlib.crc32(w) for w in
                                  [b"two", b"three", b"x" * 300, b"one", b"two", b"three"]]
    assert sizes[59:62].tolist() == [5, 300, 3]


@pytest.mark.parametrize("longest_run", [1, 3])
def test_resampling_matches_its_formula(spark, docs, longest_run):
    def features(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return len(found), [zlib.crc32(" ".join(found[i:i + n]).encode()) % 500
                            for n in range(1, longest_run + 1) for i in range(len(found) - n + 1)]

    target = [r.text for r in docs.where("doc_id < 8").collect()] + [None]
    rows = [(r.doc_id, *features(r.text)) for r in docs.collect()]
    source = Counter(b for _, _, found in rows for b in found)
    wanted = Counter(b for text in target for b in features(text)[1])
    weights = {}
    for doc_id, n, found in rows:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + 500)
                                            / ((source[b] + 1) * (wanted.total() + 500))))
                 for b in found]
        number = int(hashlib.sha256(b"7:%d" % doc_id).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((number + 0.5) / 2 ** 32)))
        weight = sum(gains) // len(gains) if gains else 0
        weights.setdefault((doc_id, len(found), weight, weight + noise), []).append(n >= 20)
    drawn = sorted(((-key[3], key[0]) for key, many in weights.items() for m in many if m))
    drawn = drawn[:len(drawn) * 25 // 100]
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"),
                                longest_run, 500, percent=25, seed=7).collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in found) == {
        key: len(many) for key, many in weights.items()}
    ranks = sorted((r["rank"], -r.score, r.doc_id) for r in found if r["rank"])
    assert ranks == [(n + 1, *row) for n, row in enumerate(drawn)]


def test_resampling_of_empty_tables(spark, docs):
    assert resampling.resample(docs.limit(0), docs).count() == 0
    found = resampling.resample(docs, docs.limit(0))
    assert found.count() == docs.count() and found.where("rank = 1").count() == 1


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + c + b for a, b in cuts for c in letters} | {a + b[1:] for a, b in cuts if b}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def test_word_counts(docs):
    expected = Counter()
    for row in docs.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", row.text or ""):
            run = lower(run)
            check = zlib.crc32(("%d:%s" % (row.doc_id, run)).encode())
            at = check % len(run)
            expected[run[:at] + run[at + 1:] if check % 3 == 0 else run] += 1
    found = spelling.word_counts(docs, slip_every=3, least_letters=4).collect()
    assert dict(map(tuple, found)) == {
        w: n for w, n in expected.items() if len(w) >= 4 and n >= 2}


def test_variants_match_all_edits(spark, docs):
    counts = dict(map(tuple, spelling.word_counts(docs, slip_every=3, least_letters=3).collect()))
    # Made-up spellings: chains of forms, ties, and letters that repeat or carry marks.
    counts |= {"colour": 5000, "color": 50, "colr": 5, "colro": 5, "aaaaaa": 3, "aaaaaaa": 30,
               "größere": 400, "grössere": 4, "grosere": 2, "grossere": 21, "tieword": 1,
               "tieworda": 90, "atieword": 90, "éa": 2, "ea": 20}
    letters = sorted(set("".join(counts)))
    near = {w: edits(w, letters) & counts.keys() for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found.collect()} == {
        w: (n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}
    assert root("colr") == "colour" and form["tieword"] == "atieword"


def test_variants_of_nothing(spark):
    rows = spark.createDataFrame([(1, None), (None, "12 !"), (2, "")], ID_TYPES)
    assert spelling.group_variants(spelling.word_counts(rows)).count() == 0
    named = spark.createDataFrame([(None, "Wörtchen wörtchen")], ID_TYPES)
    assert spelling.word_counts(named).select(F.sum("n")).first()[0] == 2
