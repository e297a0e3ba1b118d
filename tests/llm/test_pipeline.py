import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from roomheat.llm import licences, languages, near_duplicates, quality_model, repeats


def test_stages_leave_documents_as_they_came(spark, docs, sf001):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.dtypes == docs.dtypes
        assert stage(spark, docs.limit(0), sf001).count() == 0


def test_pipeline_packs_what_the_stages_keep(spark, sf001):
    documents = spark.read.parquet(sf001 + "/documents.parquet")
    pieces = corpus_pipeline.run(spark, sf001).collect()
    ids = {p.doc_id for p in pieces}
    assert ids <= {r.doc_id for r in documents.select("doc_id").collect()}
    good = spark.read.parquet(sf001 + "/labels.parquet").where("quality = 1")
    groups = near_duplicates.near_duplicates(documents.join(good, "doc_id", "left_semi"))
    wanted = {r.component_id for r in groups.collect()}
    assert len(ids & wanted) >= 0.8 * len(wanted) > 0
    lengths = {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        lengths[p.doc_id, p.doc_tokens] = lengths.get((p.doc_id, p.doc_tokens), 0) + p.length
    assert all(length == tokens for (_, tokens), length in lengths.items())


def test_classifier_keeps_prose(spark, docs):
    prose = docs.where("doc_id < 60").select("doc_id", "text")
    # Noise made up for the test.
    noise = prose.select((F.col("doc_id") + 1000).alias("doc_id"),
                         F.upper(F.replace("text", F.lit(" "), F.lit(" %%% "))).alias("text"))
    both = prose.union(noise).withColumn("n_words", F.lit("x"))
    labels = both.select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"))
    kept = quality_model.keep_accepted(both.union(both.where("doc_id = 7")), both, labels)
    assert kept.columns == both.columns
    ids = [r.doc_id for r in kept.collect()]
    copies = prose.where("doc_id = 7").count() + 1
    assert ids.count(7) == copies
    assert np.mean([n < 1000 for n in ids]) >= 0.95 and len(ids) >= 57


def test_repeated_passages_leave_the_text(docs):
    before = [r.text for r in docs.where("doc_id between 60 and 64").collect()]
    passage = before[0].split("\n")[1]
    assert all(passage in text for text in before)
    after = repeats.without_repeats(docs, 200)
    assert after.dtypes == docs.dtypes and after.count() == docs.count()
    for r in after.where("doc_id between 60 and 64").collect():
        assert passage not in r.text and r.n_chars == len(r.text) > 0


def test_exact_phrases_match_plain_search(spark, sf001):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    expected = {}
    for r in spark.read.parquet(sf001 + "/documents.parquet").collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        expected[r.doc_id] = (len(words), len(places), min(starts, default=None),
                              max(starts, default=None), ",".join(sorted({x for _, x in places})))
    found = licences.licence_labels(spark, sf001).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)
            for r in found} == expected
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} for r in found)


def test_nothing_to_scan_or_to_name(docs):
    rows, spans = licences.scan(docs.limit(0))
    assert rows.count() == spans.count() == 0
    model = languages.fit(docs)
    assert docs.limit(0).select(languages.predict(model)).count() == 0
