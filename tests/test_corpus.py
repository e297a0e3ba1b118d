import pytest

from roomheat.operators import corpus as C
from roomheat.plans import corpus_jobs as J
from tests.oracle import assert_matches

CASES = ["title_counts", "batch_titles", "title_documents", "tokenize_titles",
         "drop_punctuation", "corpus_lines", "build_title_corpus", "title_tfidf",
         "top_tfidf_terms_per_category", "term_frequency_by_category"]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf01, name):
    df = getattr(J, name)(spark, sf01)
    n = assert_matches(df, sf01, getattr(J, name.upper() + "_SQL"))
    assert n > 0


def test_tokenizer_example(spark):
    # Title documents made up for the test.
    docs = spark.createDataFrame([("A", 0, "今晚上分！go"), ("B", 1, "！？ "), ("C", 2, "中 x1")],
                                 "game_name string, batch int, text string")
    tok = C.tokenize_titles(docs)
    items = {r.game_name: [(i.item, i.pos) for i in r["items"]] for r in tok.collect()}
    assert items["A"] == [("今晚", "n"), ("晚上", "n"), ("上分", "n"), ("！", "w"), ("go", "x")]
    assert items["C"] == [("中", "n"), ("x1", "x")]
    lines = {r.game_name: r.value for r in C.corpus_lines(C.drop_punctuation(tok)).collect()}
    assert lines == {"A": "A&go 上分 晚上 今晚 ", "B": "B&", "C": "C&x1 中 "}


@pytest.mark.parametrize("n,sizes", [(199, []), (200, [199]), (201, [200]), (400, [200, 199]),
                                     (450, [200, 200])])
def test_batch_sizes(spark, n, sizes):
    rows = [("A", "2020-01-%02d" % (1 + i % 3), "t%04d" % (i % 7)) for i in range(n)]
    df = spark.createDataFrame(rows, "game_name string, day string, room_name string") \
        .selectExpr("game_name", "CAST(day AS DATE) AS day", "room_name")
    got = C.batch_titles(df).groupBy("batch").count().orderBy("batch").collect()
    assert [r["count"] for r in got] == sizes
    tail = C.batch_titles(df, keep_tail=True).count()
    assert tail == n - 1


def test_chunked_positions_match(spark, monkeypatch):
    # Titles made up for the test; one title repeats far more than a chunk.
    rows = [("A", "2020-01-01", "hot")] * 450 + [("A", "2020-01-02", "t%d" % i) for i in range(30)]
    df = spark.createDataFrame(rows, "game_name string, day string, room_name string") \
        .selectExpr("game_name", "CAST(day AS DATE) AS day", "room_name")
    whole = sorted(tuple(r) for r in C.batch_titles(df).collect())
    monkeypatch.setattr(C, "POSITION_CHUNK", 7)
    chunked = sorted(tuple(r) for r in C.batch_titles(df).collect())
    assert chunked == whole
    assert [p[2] for p in whole] == list(range(1, 401))


def test_tfidf_agrees_with_mllib(spark, sf01):
    from pyspark.ml.feature import IDF, CountVectorizer

    docs = J.drop_punctuation(spark, sf01)
    mine = {(r.game_name, r.batch, r.term): r.tfidf for r in C.title_tfidf(docs).collect()}
    cv = CountVectorizer(inputCol="tokens", outputCol="tf", minDF=1.0, minTF=1.0,
                         vocabSize=1 << 20).fit(docs)
    counted = cv.transform(docs)
    weighted = IDF(inputCol="tf", outputCol="w").fit(counted).transform(counted)
    vocab = cv.vocabulary
    theirs = {}
    for r in weighted.select("game_name", "batch", "w").collect():
        for i, v in zip(r.w.indices, r.w.values):
            theirs[(r.game_name, r.batch, vocab[i])] = v
    assert set(theirs) <= set(mine)
    assert all(abs(mine[k] - v) < 1e-9 for k, v in theirs.items())
    assert all(abs(v) < 1e-12 for k, v in mine.items() if k not in theirs)
