import re
from collections import Counter

from pyspark.sql import functions as F

from roomheat.llm import languages, licences, quality_model, quality_rules
from roomheat.llm.storage import stored
from roomheat.llm.text_statistics import with_statistics


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    covered = {i + n for i, run in enumerate(runs) if often[run] > 1 for n in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_statistics(docs):
    found = with_statistics(docs.select("text"), "text").select(
        "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert len(found) == docs.count()
    for text, *numbers in found:
        assert tuple(numbers) == counts(text)


def test_rules_keep_prose_and_drop_noise(docs):
    noise = docs.where("length(text) > 500 and doc_id < 20").select(
        (F.col("doc_id") + 1000).alias("doc_id"),
        F.upper(F.replace("text", F.lit(" "), F.lit("%%% "))).alias("text"),
        "lang", "source", "n_chars", "n_words")
    verdicts = {r.doc_id: r for r in quality_rules.judge(docs.union(noise), "doc_id").collect()}
    assert all(verdicts[r.doc_id].kept for r in docs.where("doc_id between 2 and 59").collect()
               if len(r.text.split()) >= 50)
    assert not any(v.kept for n, v in verdicts.items() if n >= 1000)
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_rules_store_documents_once(docs, monkeypatch):
    kept = []
    monkeypatch.setattr(quality_rules, "stored",
                        lambda df, name: kept.append(df.columns) or stored(df, name))
    quality_rules.keep_good(docs)
    assert sum("row" in columns for columns in kept) == 1


def test_small_groups_are_judged_by_larger_ones(spark, docs):
    prose = [r.text for r in docs.where("doc_id < 60").collect() if len(r.text.split()) >= 80]
    # Noise made up for the test.
    noisy = [text.upper().replace(" ", "%%% ") for text in prose]
    rows = [(prose[n % len(prose)], "en", "large", True) for n in range(300)]
    rows += [(noisy[0], "en", "lone", False), (noisy[1], "xx", "lone", False)]
    rows += [(text, "en", "mixed", False) for text in noisy[:9]] + [(prose[0], "en", "mixed", True)]
    rows += [(text, "yy", "mixed", False) for text in noisy[:9]] + [(prose[0], "yy", "mixed", True)]
    made = spark.createDataFrame(rows, "text string, lang string, source string, good boolean")
    verdicts = quality_rules.judge(made, "lang", "source", "good").collect()
    assert len(verdicts) == len(rows)
    assert [v for v in verdicts if v.kept != v.good] == []


def test_licences(spark, docs):
    rows, spans = licences.scan(docs)
    labels = {r.doc_id: set(r.labels) for r in rows.join(spans, "row").groupBy("doc_id").agg(
        F.collect_list("label").alias("labels")).collect()}
    by_text = {r.text: r.doc_id for r in docs.collect() if r.text}
    found = {text[:12]: labels.get(n) for text, n in by_text.items() if n in labels}
    assert found == {"Licensed und": {"cc-by", "cc-by-nc"}, "All rights r": {"reserved"},
                     "the GNU Gene": {"gpl"}}
    twice = spans.where("label = 'reserved'").orderBy("start").collect()
    assert [r.start for r in twice] == [0, 3]


def test_language_of_held_out_documents(spark, sf01):
    found = languages.document_languages(spark, sf01)
    docs = spark.read.parquet(sf01 + "/documents.parquet").select("doc_id", "lang")
    held = found.where("held_out").join(docs, "doc_id")
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count()


def test_language_without_letters_or_examples(docs):
    model = languages.fit(docs.where("lang is null"))
    assert model.predict("some text") == ("und", 0.0)
    model = languages.fit(docs)
    assert model.predict(None) == model.predict(" 12 !") == ("und", 0.0)


def test_quality_of_held_out_documents(spark, sf01):
    found = quality_model.quality_scores(spark, sf01)
    labels = spark.read.parquet(sf01 + "/labels.parquet").where("quality is not null")
    held = found.where("held_out").join(labels, "doc_id")
    assert held.where("predicted = quality").count() >= 0.95 * held.count()
    assert found.where("score is null or score < 0 or score > 1").count() == 0


def test_quality_without_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    counted = with_statistics(docs, "doc_id")
    assert quality_model.fit(counted, none).predict(counted.toPandas()).tolist() == [
        quality_model.UNDECIDED] * docs.count()
