import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from roomheat.llm import bpe, packing, token_counts


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.tokenizer_path())


@pytest.fixture(scope="module")
def code():
    return bpe.Transducer(bpe.read_tokenizer(bpe.tokenizer_path()))


def check(code, library, text):
    ids = np.frombuffer(b"".join(code.encode(text)), "<u4")
    expected = library.encode(text, add_special_tokens=False).ids
    assert ids.tolist() == expected
    assert code.spell(ids) == library.decode(expected, skip_special_tokens=False)


def test_encoding_equals_the_library(code, library, docs):
    for row in docs.collect():
        check(code, library, row.text or "")
    for text in ["ΟΔΟΣ İ <|endoftext|>x<|startoftext|>", "it's 'S don'T", "a\x1fb  c\x85d", "!!,. ;"]:
        check(code, library, text)


@pytest.mark.parametrize("letters", ["ab", "aehinorst", "é漢🎉a", "!?.,-"])
def test_words_longer_than_the_window(code, library, letters):
    rng = random.Random(letters)
    check(code, library, "".join(rng.choice(letters) for _ in range(9000)))


def test_reading_puts_characters_together(code):
    ids = np.frombuffer(b"".join(code.encode("é漢字 🎉 word")), "<u4")
    assert "".join(code.read(ids)) == "é漢字 🎉 word "


def test_reading_in_runs(code, monkeypatch):
    text = "é漢字 🎉<|endoftext|>word é<|endoftext|>"
    ids = np.frombuffer(b"".join(code.encode(text)), "<u4")
    whole = "".join(code.read(ids))
    monkeypatch.setattr(bpe, "READ_TOGETHER", 1)
    assert "".join(code.read(ids)) == whole == "é漢字 🎉 <|endoftext|>word é <|endoftext|>"
    # Half a character before a special token is not carried over it.
    broken = np.array([code.inner[0xC3], code.special["<|endoftext|>"], code.final[0xA9]], "<u4")
    assert "".join(code.read(broken)) == "\ufffd<|endoftext|>\ufffd "
    assert "".join(code.read(ids[:0])) == ""


def test_documents_are_decoded_to_readable_text(spark):
    rows = spark.createDataFrame([(1, "é漢字 🎉 word"), (2, None)], "doc_id long, text string")
    found = bpe.encode_documents(rows, bpe.tokenizer_path()).select("doc_id", "readable").collect()
    assert sorted(found) == [(1, "é漢字 🎉 word "), (2, "")]


def test_pieces_cover_every_id_once(docs, library):
    pieces = packing.pack_texts(docs, bpe.tokenizer_path(), 256).collect()
    windows = {}
    for p in pieces:
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in windows.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
    sizes = [sum(n for _, n in parts) for parts in windows.values()]
    assert all(n == 256 or n & (n - 1) == 0 for n in sizes)
    found, document = Counter(), []
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.start == len(document)
        document += np.frombuffer(p.ids, "<u4").tolist()
        assert len(p.ids) == 4 * p.length and len(document) <= p.doc_tokens
        if len(document) == p.doc_tokens:
            found[p.doc_id, tuple(document)] += 1
            document = []
    assert not document
    assert found == Counter(
        (r.doc_id, (*library.encode(r.text or "", add_special_tokens=False).ids, packing.END_ID))
        for r in docs.collect())


def test_the_tokenizer_is_let_go_after_encoding():
    texts = pa.RecordBatch.from_pydict({"doc_id": [7], "text": ["some words"]})
    [(_, [ids])] = bpe.encode_texts(iter([texts]), bpe.read_tokenizer(bpe.tokenizer_path()))
    assert bpe.transducer.cache_info().currsize
    coded = pa.RecordBatch.from_pydict({"doc_id": [7], "ids": [ids], "task": [0], "position": [0]})
    [pieces] = packing.cut_documents(iter([coded]), {0: 0}, 2, [], 1)
    assert pieces.column("ids").to_pylist() == [ids]
    assert not bpe.transducer.cache_info().currsize


def test_no_documents(docs):
    nothing = docs.limit(0)
    assert packing.pack_texts(nothing, bpe.tokenizer_path()).count() == 0
    assert bpe.encode_documents(nothing, bpe.tokenizer_path()).count() == 0


def test_counting_goes_on_over_files(spark, tmp_path):
    files = {"a": [5, 6, 2, 7], "b": [8, 8], "c": [9, 2, 2, 4]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    (tmp_path / "bb").write_bytes(b"")
    found = token_counts.count_tokens(spark, str(tmp_path), 2).orderBy("document").collect()
    assert [(r.document, r.n_tokens, r.complete) for r in found] == [
        (0, 2, True), (1, 4, True), (2, 0, True), (3, 1, False)]
    assert token_counts.separators(np.array([2, 1, 2, 2]), 2, block=3).tolist() == [0, 2, 3]


@pytest.mark.parametrize("dtype, separator", [
    ("<u2", 2), ("<u2", 0), ("<u4", 0x0202), ("<u2", 0xEF02)])
def test_large_files_are_counted_in_blocks(spark, tmp_path, dtype, separator):
    rng = np.random.default_rng(7)
    files = {}
    for name in ["a b", "b", "c"]:
        files[name] = rng.choice([separator, 2, 0, 0x0200, 0x0202, 0xBBEF, 0x01BF, 300, 9, 513], 3000)
        files[name][:2] = 0xBBEF, 0x02BF
        (tmp_path / name).write_bytes(files[name].astype(dtype).tobytes() + b"\x02")
    expected, length = [], 0
    for name, ids in files.items():
        start = 0
        for n, token in enumerate(ids.tolist()):
            if token == separator:
                expected.append((len(expected), name, start, length, True))
                start, length = n + 1, 0
            else:
                length += 1
    if length:
        expected.append((len(expected), name, start, length, False))
    # No file may be read as a whole.
    limits = {"spark.sql.files.maxPartitionBytes": "501",
              "spark.sql.sources.binaryFile.maxLength": "501"}
    before = {name: spark.conf.get(name) for name in limits}
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        found = token_counts.count_tokens(spark, str(tmp_path), separator, dtype).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted((r.document, r.path.rsplit("/", 1)[1], r.start, r.n_tokens, r.complete)
                  for r in found) == expected
