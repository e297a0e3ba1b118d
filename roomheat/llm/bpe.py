"""Byte-pair encoding and decoding of whole texts in constant memory.

The encoder is a streaming transducer. Text is cut into pieces at white
space; a piece is split into words by the tokenizer's own pattern, and the
merges run inside each word. A word longer than the window is merged window by
window: the merge list fixes how many symbols past a token can still change it
(``lookahead``), so a token further than that from the window's end is final
and is emitted at once. Decoding is the reverse state machine, from ids to
bytes to text, holding back only an unfinished character.

A null text encodes like an empty one: no ids and an empty decoded text.
"""

from __future__ import annotations

import codecs
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomheat.llm.storage import documents

NO_MERGE = 1 << 60
ID_BITS = 20
WORD_END = "</w>"
#: White space to Python's str.split, but not to the tokenizer.
SEPARATOR_CONTROLS = regex.compile("[\x1c-\x1f]")
MARKS = ".,;:!?"
#: Encoded pieces of text kept for reuse, in each of two generations.
REMEMBERED_PIECES = 1 << 19
LONGEST_REMEMBERED = 64
SLICE_CHARS = 1 << 20
#: Tokens whose bytes are decoded at once.
READ_TOGETHER = 4096


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shifted = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(shifted)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Symbols behind a token that can still change it, for a merge list.

    A merge (a, x) that happens only because of text further right changes the
    token at a's left edge. That can matter to a later merge whose right part
    begins with a, and so on leftwards, always to a later merge. The longest
    such chain, plus one token across the edge, bounds the distance.
    """
    reach: dict[str, int] = {}
    longest = 1
    for left, right in merges:
        left, right = left.removesuffix(WORD_END), right.removesuffix(WORD_END)
        further = max(reach.get(right[:n], 0) for n in range(1, len(right) + 1)) if right else 0
        reach[left] = max(reach.get(left, 0), len(left) + further)
        longest = max(longest, len(left) + len(right))
    return max(reach.values(), default=0) + longest


class Transducer:
    """Encodes and decodes with one tokenizer file (byte-level BPE with word ends).

    Raises ValueError for a file whose normalizer, splitting or model differ
    from what is implemented, instead of giving other ids than it would.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        normalizers = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        split, *rest = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if (normalizers != ["NFC", "Replace", "Lowercase"] or model["type"] != "BPE"
                or model["end_of_word_suffix"] != WORD_END or model["ignore_merges"]
                or split.get("type") != "Split" or [p["type"] for p in rest] != ["ByteLevel"]
                or spec["decoder"]):
            raise ValueError("the tokenizer file is not a lower-casing BPE with word ends")
        self.words = regex.compile(split["pattern"]["Regex"])
        vocab = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m)
                  for m in model["merges"]]
        self.pairs = {
            vocab[a] << ID_BITS | vocab[b]: rank << ID_BITS | vocab[a + b]
            for rank, (a, b) in reversed(list(enumerate(merges)))}
        symbols = byte_symbols()
        self.inner = [vocab[s] for s in symbols]
        self.final = [vocab[s + WORD_END] for s in symbols]
        self.lookahead = sufficient_lookahead(merges)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(%s)" % "|".join(
            regex.escape(t) for t in sorted(self.special, key=len, reverse=True)))
        self.strings = {i: s for s, i in (vocab | self.special).items()}
        byte_of = {s: b for b, s in enumerate(symbols)}
        self.is_special = np.zeros(max(self.strings) + 1, bool)
        self.is_special[list(self.special.values())] = True
        self.bytes_of = {
            i: bytes(byte_of[c] for c in s.removesuffix(WORD_END)) + b" " * s.endswith(WORD_END)
            for i, s in self.strings.items() if not self.is_special[i]}
        self.raw = [i.to_bytes(4, "little") for i in range(max(self.strings) + 1)]
        self.marks = {m: self.raw[vocab[m + WORD_END]] for m in MARKS}
        self.recent: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _merge(self, ids: list[int]) -> list[int]:
        """Apply the merges in order of rank, the leftmost first."""
        find = self.pairs.get
        ranks = [find(a << ID_BITS | b, NO_MERGE) for a, b in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != NO_MERGE:
            i = ranks.index(best)
            ids[i] = new = best & (1 << ID_BITS) - 1
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = find(ids[i - 1] << ID_BITS | new, NO_MERGE)
            if i < len(ranks):
                ranks[i] = find(new << ID_BITS | ids[i + 1], NO_MERGE)
        return ids

    def _whole(self, raw: bytes) -> list[int]:
        ids = [self.inner[b] for b in raw]
        ids[-1] = self.final[raw[-1]]
        return self._merge(ids)

    def _word(self, word: str) -> Iterator[list[int]]:
        raw, start, window = word.encode("utf-8"), 0, 4 * self.lookahead
        while len(raw) - start > window:
            ids, end = self._merge([self.inner[b] for b in raw[start:start + window]]), start
            stable = start + window - self.lookahead
            for n, token in enumerate(ids):
                size = len(self.strings[token])
                if end + size > stable:
                    break
                end += size
            yield ids[:n]
            start = end
        yield self._whole(raw[start:])

    def _ids(self, text: str, whole_word: bool = False) -> bytes:
        """The ids of text without white space, as little-endian 32-bit integers."""
        word = text[:-1]
        if text[-1] in MARKS and word.isalpha():
            # Two words; remembering them together would only fill the memory.
            recent = self.recent
            return ((recent[word] if word in recent else self._ids(word, True))
                    + self.marks[text[-1]])
        found = self.earlier.get(text)
        if found is not None:
            pass
        elif whole_word or text.isalpha():
            ids = self._whole(text.encode("utf-8")) if len(text) <= LONGEST_REMEMBERED else (
                i for part in self._word(text) for i in part)
            found = b"".join([self.raw[i] for i in ids])
        else:
            recent = self.recent
            found = b"".join(recent[word] if word in recent else self._ids(word, True)
                             for word in self.words.findall(text))
        if len(text) <= LONGEST_REMEMBERED:
            if len(self.recent) >= REMEMBERED_PIECES:
                self.earlier = self.recent.copy()
                self.recent.clear()
            self.recent[text] = found
        return found

    def _plain(self, text: str) -> bytes:
        # Python would write a sigma at a word's end differently.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if SEPARATOR_CONTROLS.search(text):
            pieces = filter(None, regex.split(r"[^\S\x1c-\x1f]+", text))
        else:
            pieces = text.split()
        known, ids = self.recent.get, self._ids
        return b"".join([known(p) or ids(p) for p in pieces])

    def encode(self, text: str) -> Iterator[bytes]:
        """The ids of a text, piece by piece, as little-endian 32-bit integers."""
        for n, part in enumerate(self.specials.split(text) if "<|" in text else [text]):
            if n % 2:
                yield self.special[part].to_bytes(4, "little")
                continue
            for piece in slices(part):
                yield self._plain(piece)

    def spell(self, ids: np.ndarray) -> str:
        """The decoded text: this tokenizer has no decoder, so tokens are set apart by blanks."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))

    def read(self, ids: np.ndarray) -> Iterator[str]:
        """Readable text: bytes put together to characters, word ends as blanks."""
        state, start = codecs.getincrementaldecoder("utf-8")("replace"), 0
        for end in [*np.flatnonzero(self.is_special[ids]).tolist(), len(ids)]:
            for at in range(start, end, READ_TOGETHER):
                run = ids[at:min(at + READ_TOGETHER, end)].tolist()
                yield state.decode(b"".join(map(self.bytes_of.__getitem__, run)))
            yield state.decode(b"", final=True)
            if end < len(ids):
                yield self.strings[int(ids[end])]
            start = end + 1


def slices(text: str) -> Iterator[str]:
    """``text`` cut where a blank stands before an ASCII letter or digit.

    Neither normalization nor splitting looks across such a place.
    """
    start = 0
    while len(text) - start > SLICE_CHARS:
        cut = regex.compile(r" (?=[A-Za-z0-9])").search(text, start + SLICE_CHARS)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


@lru_cache(maxsize=2)
def transducer(tokenizer_json: str) -> Transducer:
    """One per Python worker, so that later tasks reuse its tables."""
    return Transducer(tokenizer_json)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(batches: Iterator[pa.RecordBatch], spec: str) -> Iterator[tuple]:
    """The ids of ``doc_id, text`` batches: a column of ids and a list of ids for some rows at a time."""
    code = transducer(spec)
    for batch in batches:
        for part in small_batches(batch):
            yield part.column("doc_id"), [b"".join(code.encode(t.as_py() or ""))
                                          for t in part.column("text")]


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every text, and the text they decode to: ``doc_id, ids, decoded, readable``.

    ``tokenizer`` is the path of a tokenizer file on the submitting machine.
    ``ids`` holds little-endian unsigned 32-bit integers, and ``decoded`` is made
    from the ids alone: the tokens as the tokenizer spells them. ``readable`` has
    the characters that they stand for. Repeated rows give repeated results; a null text gives
    empty ones; other columns are ignored.
    """
    spec = read_tokenizer(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = transducer(spec)
        for doc_ids, ids in encode_texts(batches, spec):
            numbers = [np.frombuffer(x, "<u4") for x in ids]
            text = [code.spell(x) for x in numbers]
            readable = ["".join(code.read(x)) for x in numbers]
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(ids, pa.binary()), pa.array(text, pa.string()),
                 pa.array(readable, pa.string())], ["doc_id", "ids", "decoded", "readable"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, ids binary, decoded string, readable string")


def small_batches(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Slices of a batch, so that results of long texts do not pile up."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def n_ids(ids: str | Column) -> Column:
    return F.octet_length(ids).cast("long") / 4


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many tokens each document has, with digests of its ids, their decoding and their readable text."""
    coded = encode_documents(documents(spark, sf_dir), tokenizer_path())
    return coded.select(
        "doc_id", n_ids("ids").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.sha2(F.col("readable").cast("binary"), 256).alias("readable_sha256"))
