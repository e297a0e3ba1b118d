"""Jobs that build the title corpus and weight its terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomheat.operators import corpus as C
from roomheat.plans.common import SNAPSHOTS_SQL, snapshots
from roomheat.sources.sinks import write_partitions
from roomheat.sources.workspace import checkpointed, job_dir


def title_counts(spark: SparkSession, base_dir: str, size: int = 200) -> DataFrame:
    """Titles and whole batches per category."""
    return C.title_counts(snapshots(spark, base_dir), size)


TITLE_COUNTS_SQL = "WITH" + SNAPSHOTS_SQL + """
SELECT game_name, count(*) AS n_titles, CAST(floor(count(*) / 200) AS BIGINT) AS n_batches
FROM snapshots GROUP BY game_name"""


def title_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collapsed (category, day, title) keys of every snapshot."""
    return C.title_keys(snapshots(spark, base_dir))


def batch_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every category's titles numbered and cut into batches of 200."""
    return C.batch_title_keys(title_keys(spark, base_dir))


BATCHES_SQL = SNAPSHOTS_SQL + """,
numbered AS (
    SELECT game_name, day, room_name,
           row_number() OVER (PARTITION BY game_name ORDER BY day, room_name) - 1 AS pos,
           count(*) OVER (PARTITION BY game_name) AS n
    FROM snapshots
),
batches AS (
    SELECT game_name, CAST(floor((pos - 1) / 200) AS INTEGER) AS batch, CAST(pos AS BIGINT) AS pos,
           day, room_name
    FROM numbered WHERE pos >= 1 AND floor((pos - 1) / 200) < floor(n / 200)
),
documents AS (
    SELECT game_name, batch, string_agg(room_name, '' ORDER BY pos) AS text
    FROM batches GROUP BY game_name, batch
)"""

BATCH_TITLES_SQL = "WITH" + BATCHES_SQL + "\nSELECT * FROM batches"


def title_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One text per category batch, titles joined without a separator."""
    return C.title_documents(C.batch_title_keys(title_keys(spark, base_dir)))


TITLE_DOCUMENTS_SQL = "WITH" + BATCHES_SQL + "\nSELECT * FROM documents"


def tokenize_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged tokens of every title document."""
    return C.tokenize_titles(C.title_documents(C.batch_title_keys(title_keys(spark, base_dir))))


_WS = r"\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
TOKEN_RE2 = r"\p{Han}+|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+|[^\p{L}\p{N}" + _WS + "]"


def _tokens_sql(text: str) -> str:
    """DuckDB expression: the tagged tokens of ``text`` as a list of structs."""
    return ("flatten(list_transform(regexp_extract_all(%s, '%s'), lambda r: CASE "
            "WHEN regexp_matches(r, '^\\p{Han}') THEN list_transform("
            "range(1, greatest(length(r) - 1, 1) + 1), lambda i: {'item': substring(r, i, 2), 'pos': 'n'}) "
            "WHEN regexp_matches(r, '^[\\p{L}\\p{N}]') THEN [{'item': r, 'pos': 'x'}] "
            "ELSE [{'item': r, 'pos': 'w'}] END))" % (text, TOKEN_RE2))


def _words_sql(items: str) -> str:
    return "list_transform(list_filter(%s, lambda t: t.pos <> 'w'), lambda t: t.item)" % items


TOKENIZE_TITLES_SQL = "WITH" + BATCHES_SQL + """
SELECT game_name, batch, %s AS items FROM documents""" % _tokens_sql("text")

WORDS_SQL = BATCHES_SQL + """,
docs AS (SELECT game_name, batch, %s AS tokens FROM documents)""" % _words_sql(_tokens_sql("text"))


def drop_punctuation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token lists of every title document without punctuation."""
    return C.title_corpus(title_keys(spark, base_dir))


DROP_PUNCTUATION_SQL = "WITH" + WORDS_SQL + "\nSELECT * FROM docs"


def corpus_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus lines of every title document."""
    return C.corpus_lines(C.title_corpus(title_keys(spark, base_dir)))


CORPUS_LINES_SQL = "WITH" + WORDS_SQL + """
SELECT game_name, batch,
       game_name || '&' || array_to_string(list_transform(list_reverse(tokens), lambda t: t || ' '), '')
         AS value
FROM docs"""


def write_title_corpus(lines: DataFrame, path: str) -> None:
    """Write corpus lines as text, one output per category, in batch order.

    Categories present in ``lines`` replace their earlier output; others stay.
    Lines are split into ranges, so a large category is several files, which
    hold its batches in the order of their names.
    """
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (lines.repartitionByRange(n, "game_name", "batch")
               .sortWithinPartitions("game_name", "batch"))
    write_partitions(ordered.select("game_name", "value"), path, ["game_name"], "text")


def build_title_corpus(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The corpus job end to end, writing one text output per category.

    The corpus lines are checkpointed once, then written as text partitioned
    by category and returned.
    """
    lines = checkpointed(C.corpus_lines(C.title_corpus(title_keys(spark, base_dir))))
    write_title_corpus(lines, out_dir or job_dir(spark, "corpus"))
    return lines


BUILD_TITLE_CORPUS_SQL = CORPUS_LINES_SQL


def title_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF of every term of every title document.

    The documents feed the term counts, the document frequencies and the
    document count, so they are stored once.
    """
    return C.title_tfidf(checkpointed(C.title_corpus(title_keys(spark, base_dir))))


TFIDF_SQL = WORDS_SQL + """,
tf AS (SELECT game_name, batch, term, count(*) AS tf
       FROM (SELECT game_name, batch, unnest(tokens) AS term FROM docs) GROUP BY ALL),
dfs AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
tfidf AS (
    SELECT game_name, batch, term, tf, df,
           ln((CAST((SELECT count(*) FROM docs) AS DOUBLE) + 1) / (df + 1)) AS idf,
           tf * ln((CAST((SELECT count(*) FROM docs) AS DOUBLE) + 1) / (df + 1)) AS tfidf
    FROM tf JOIN dfs USING (term)
)"""

TITLE_TFIDF_SQL = "WITH" + TFIDF_SQL + "\nSELECT * FROM tfidf"


def top_tfidf_terms_per_category(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The most characteristic title terms of each category."""
    docs = checkpointed(C.title_corpus(title_keys(spark, base_dir)))
    return C.top_tfidf_terms_per_category(C.title_tfidf(docs), k)


TOP_TFIDF_TERMS_PER_CATEGORY_SQL = "WITH" + TFIDF_SQL + """,
scores AS (SELECT game_name, term, sum(tfidf) AS score FROM tfidf GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY game_name
                                             ORDER BY round(score, 9) DESC, term) AS INTEGER) AS rank
           FROM scores)
SELECT game_name, rank, term, score FROM ranked WHERE rank <= 20"""


def term_frequency_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every title term per category over all snapshots."""
    return C.term_frequency_by_category(snapshots(spark, base_dir))


TERM_FREQUENCY_BY_CATEGORY_SQL = "WITH" + SNAPSHOTS_SQL + """,
t AS (SELECT game_name, %s AS tokens FROM snapshots),
u AS (SELECT game_name, tokens, unnest(list_distinct(tokens)) AS term FROM t)
SELECT game_name, term,
       CAST(sum(len(list_filter(tokens, lambda x: x = term))) AS BIGINT) AS n, count(*) AS n_titles
FROM u GROUP BY game_name, term""" % _words_sql(_tokens_sql("room_name"))


def title_word_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title words that go with more or less heat than the same rooms have without them."""
    return C.title_word_lift(snapshots(spark, base_dir))


TITLE_WORD_LIFT_SQL = "WITH" + SNAPSHOTS_SQL + """,
seen AS (SELECT room_id, room_hot, list_distinct(%s) AS terms FROM snapshots WHERE room_hot > 0),
pairs AS (SELECT DISTINCT room_id, unnest(terms) AS term FROM seen),
own AS (
    SELECT term, avg(room_hot) FILTER (WHERE list_contains(terms, term)) AS with_term,
           avg(room_hot) FILTER (WHERE NOT list_contains(terms, term)) AS without_term
    FROM pairs JOIN seen USING (room_id) GROUP BY room_id, term
)
SELECT term, count(*) AS n_rooms, avg(with_term / without_term) AS lift
FROM own WHERE without_term IS NOT NULL GROUP BY term""" % _words_sql(_tokens_sql("room_name"))
