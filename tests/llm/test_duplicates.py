import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from roomheat.llm import embedding_duplicates, near_duplicates, repeats
from roomheat.llm.links import bundled, components
from roomheat.llm.shingles import shingle_sets


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def least_linked(ids, linked):
    least = list(ids)
    for _ in ids:
        least = [min([least[i], *(least[j] for j in range(len(ids)) if linked(i, j))])
                 for i in range(len(ids))]
    return least


def test_near_duplicates_match_all_pairs(docs):
    rows = docs.collect()
    sets = [shingles(r.text) for r in rows]

    def linked(i, j):
        return bool(sets[i]) and 4 * len(sets[i] & sets[j]) >= 3 * len(sets[i] | sets[j])

    pairs = {(i, j) for i in range(len(rows)) for j in range(len(rows)) if linked(i, j)}
    least = least_linked([r.doc_id for r in rows], lambda i, j: (i, j) in pairs)
    found = near_duplicates.near_duplicates(docs).collect()
    assert Counter(map(tuple, found)) == Counter(
        (r.doc_id, len(s), c) for r, s, c in zip(rows, sets, least))
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id = 0").count() == 1


@pytest.mark.parametrize("paired", [2, 32])
def test_links_at_the_least_similarity_are_found(spark, monkeypatch, paired):
    monkeypatch.setattr(near_duplicates, "PAIRED_CLASSES", paired)
    rng, texts = random.Random(8), []
    for n in range(40):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([12, 40, 110, 300]))]
        texts.append(" ".join(words))
        for edits in range(1, 2 + len(words) // 20):
            edited = words + ["more"] * (edits % 3)
            for at in rng.sample(range(len(words)), edits):
                edited[at] = "x"
            texts.append(" ".join(edited))
    sets = [shingles(text) for text in texts]
    linked = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
              if 4 * len(a & b) >= 3 * len(a | b)}
    assert len(texts) + 50 < len(linked) < len(texts) ** 2 / 10
    least = least_linked(range(len(texts)), lambda i, j: (i, j) in linked)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(table).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(least))


def test_shared_passages_make_no_candidates(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PAIRED_CLASSES", 2)
    rng = random.Random(3)

    def words(n):
        return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]

    passages = [words(24) for _ in range(12)]
    # Any two texts have at most one of their two passages in common.
    texts = [" ".join(words(100) + passages[i % 5] + passages[5 + i % 7]) for i in range(35)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = near_duplicates.prefixes(table, np.empty(0, np.int64)).localCheckpoint()
    assert near_duplicates.candidate_links(classes).where("a != b").count() == 0


def test_small_groups_are_compared_together(spark):
    rows = [(n, n // 2) for n in range(600)] + [(n, -1) for n in range(600, 1000)]
    table = spark.createDataFrame(rows, "node long, family long")
    found = {r.node: r.family for r in bundled(table, "family").collect()}
    assert len(found) == 1000 and len(set(found.values())) <= 5
    assert all(found[n] == found[n + 1] for n in range(0, 600, 2))
    assert {found[n] for n in range(600, 1000)} == {-1}


def test_texts_hashed_together_keep_their_own_shingles():
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["A", "a", "b", "É", "c\td"]) for _ in range(n)) for n in range(40)]
    texts += [None, " x ", "long " * 30000 + "end", "", "a b c d e"]
    together = shingle_sets(texts)
    assert [len(s) for s in together] == [len(shingles(t)) for t in texts]
    known = {}
    for text, found in zip(texts, together):
        assert np.array_equal(found, shingle_sets([text])[0])
        assert known.setdefault(frozenset(shingles(text)), found.tolist()) == found.tolist()


@pytest.mark.parametrize("length", [60, 400])
def test_repeats_match_every_window(docs, length):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[i:i + length] for _, t in rows for i in range(len(t) - length + 1))
    expected = Counter()
    for doc_id, text in rows:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = int(np.count_nonzero(np.diff(gone.astype(int)) == 1) + gone[0])
        expected[doc_id, int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()] += 1
    found = repeats.remove_repeats(docs, length).select(
        "row.doc_id", "n_removed", "n_spans", "kept").collect()
    assert expected == Counter(
        (r.doc_id, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found)


def test_embeddings_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 8))
    vectors = np.concatenate([base, base[:20] + rng.normal(size=(20, 8)) * 0.15, base[:5]])
    rows = [(n, [float(x) for x in v], n % 2) for n, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 8, 1), (902, [1.0, None] * 4, 1),
             (903, [float("nan")] * 8, 1), (904, rows[0][1], None), (905, [1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(len(vectors)) % 2
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    least = least_linked(range(len(vectors)), lambda i, j: linked[i, j])
    expected = {n: (int(linked[n].sum()) - 1, least[n]) for n in range(len(vectors))}
    expected |= {n: (0, n) for n in range(900, 906)}
    found = embedding_duplicates.linked_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_links_across_cells_are_found(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "centres", lambda vectors: {2: np.eye(2)})
    angles = np.radians([44.8, 65.6])
    table = spark.createDataFrame(
        [(n, [float(np.cos(a)), float(np.sin(a))], 1) for n, a in enumerate(angles)],
        "vec_id long, embedding array<double>, label int")
    for nearest in (2, None):
        found = embedding_duplicates.linked_vectors(table, nearest).collect()
        assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [
            (0, 1, 0), (1, 1, 0)]


def test_nearest_cells_find_planted_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "PER_CELL", 60)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(1200, 16))
    near = base[::4] + rng.normal(size=(300, 16)) * 0.25
    vectors = np.concatenate([base, near])
    table = spark.createDataFrame([(n, v.tolist(), 1) for n, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    exact = {r.vec_id: r.n_links for r in embedding_duplicates.linked_vectors(table, None).collect()}
    assert [exact[n] for n in range(len(vectors))] == expected.tolist()
    found = {r.vec_id: r.n_links for r in embedding_duplicates.linked_vectors(table).collect()}
    assert all(found[n] <= links for n, links in exact.items())
    asked = [n for n in exact if n % 100 == 0]
    assert sum(found[n] for n in asked) >= 0.9 * sum(exact[n] for n in asked) > 0
    assert sum(found.values()) >= 0.95 * expected.sum() > 200


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(n, n + 1) for n in range(5, 40)] + [(50, 51), (60, 60)],
                                  "a long, b long")
    assert {tuple(r) for r in components(edges).collect()} == {
        *((n, 5) for n in range(5, 41)), (50, 50), (51, 50)}


def test_empty_tables(docs):
    nothing = docs.limit(0)
    assert near_duplicates.near_duplicates(nothing).count() == 0
    assert repeats.remove_repeats(nothing).count() == 0
