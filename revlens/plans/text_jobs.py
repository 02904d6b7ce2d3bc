"""Keyword and vocabulary jobs, lexicon matching, and the full dashboard refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import aggregate as agg
from revlens.operators import keywords as kw
from revlens.operators import rank
from revlens.operators.comments import canonical_comments as canonical_frame
from revlens.operators.discovery import discover_words
from revlens.operators.sketches import approx_top_words
from revlens.plans.common import CANONICAL_COMMENTS_SQL, canonical, car_models, raw_comments, run_dir
from revlens.sources.tables import publish, read_published, read_table
from revlens.sources.wordlists import lexicon, stopword_list as clean_stopwords, write_wordlist


def stopwords(spark: SparkSession, folder: str) -> DataFrame:
    return clean_stopwords(read_table(spark, folder, "stopword_lines"))


def domain_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "domain_terms")


# --- entry points -----------------------------------------------------------


def run_entity_keywords_job(spark: SparkSession, source: str, target: str, k: int = kw.TOP_KEYWORDS) -> DataFrame:
    """Load the stop words, rank each car's keywords per slice and publish ``car_keywords``."""
    counts = kw.keyword_counts(canonical(spark, source), car_models(spark, source), stopwords(spark, source))
    publish(kw.keywords_by_entity(counts, k), f"{target}/car_keywords")
    return read_published(spark, f"{target}/car_keywords")


def run_category_keywords_job(spark: SparkSession, source: str, target: str, k: int = kw.TOP_KEYWORDS) -> DataFrame:
    """Rank each category's keywords per slice and publish ``car_type_keywords``."""
    cars = car_models(spark, source)
    counts = kw.keyword_counts(canonical(spark, source), cars, stopwords(spark, source))
    publish(kw.keywords_by_category(counts, cars, k), f"{target}/car_type_keywords")
    return read_published(spark, f"{target}/car_type_keywords")


def run_corpus_vocabulary_job(spark: SparkSession, source: str, target: str,
                              k: int = kw.TOP_VOCABULARY) -> DataFrame:
    """List the k most frequent words and write them, one per line in rank order, as text."""
    top = kw.vocabulary_top(canonical(spark, source), stopwords(spark, source), k)
    publish(top, f"{target}/vocabulary_counts")
    result = read_published(spark, f"{target}/vocabulary_counts")
    write_wordlist(result, f"{target}/vocabulary.txt", order_col="rank")
    return result


def run_word_discovery(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Find the words of two to six Han characters, publish them with their figures and list them in a text file, most frequent first."""
    texts = canonical(spark, source).where("has_text")
    publish(discover_words(texts, stopwords(spark, source), f"{target}/strings"), f"{target}/words")
    found = read_published(spark, f"{target}/words")
    write_wordlist(found.orderBy(F.desc("count"), "word"), f"{target}/words.txt")
    return found


def run_all_results_refresh(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rebuild the five dashboard tables from one read and one tokenisation.

    The canonical comments are written once as a staging table (which also cuts
    the lineage), keyword counts are computed once from it, and every result
    table is derived from those two.  Returns ``(table, rows)``.
    """
    cars = car_models(spark, source)
    staged = f"{target}/staging/comments"
    canonical_frame(raw_comments(spark, source), cars, keep_raw=True).write.mode("errorifexists").parquet(staged)
    comments = spark.read.parquet(staged)
    counts_path = f"{target}/staging/keyword_counts"
    kw.keyword_counts(comments, cars, stopwords(spark, source)).write.mode("errorifexists").parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    outputs = {
        "car_evaluation_stats": agg.sentiment_counts(comments, cars),
        "car_comments": rank.top_comments_by_entity(comments, cars),
        "car_keywords": kw.keywords_by_entity(counts),
        "car_type_comments": rank.top_comments_by_category(comments, cars),
        "car_type_keywords": kw.keywords_by_category(counts, cars),
    }
    sizes = []
    for name, df in outputs.items():
        publish(df, f"{target}/{name}")
        sizes.append((name, read_published(spark, f"{target}/{name}").count()))
    return spark.createDataFrame(sizes, "table string, rows bigint")


# --- queries over a folder of tables ----------------------------------------


def stopword_list(spark: SparkSession, folder: str) -> DataFrame:
    return stopwords(spark, folder)


def comment_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return kw.comment_tokens(canonical(spark, folder), stopwords(spark, folder)).drop("is_stopword")


def entity_keywords_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_entity_keywords_job(spark, folder, run_dir(spark, "entity_keywords_job"))


def category_keywords_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_category_keywords_job(spark, folder, run_dir(spark, "category_keywords_job"))


def keyword_cloud_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Word-cloud weights of every car's and category's keywords, from one count of the comments."""
    counts = f"{run_dir(spark, 'keyword_cloud_weights')}/keyword_counts"
    cars = car_models(spark, folder)
    kw.keyword_counts(canonical(spark, folder), cars, stopwords(spark, folder)).write.parquet(counts)
    return kw.cloud_weights(spark.read.parquet(counts), cars)


def corpus_vocabulary_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_corpus_vocabulary_job(spark, folder, run_dir(spark, "corpus_vocabulary_job"))


def word_discovery_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_word_discovery(spark, folder, run_dir(spark, "word_discovery_job"))


def approx_vocabulary_top(spark: SparkSession, folder: str) -> DataFrame:
    toks = kw.comment_tokens(canonical(spark, folder), stopwords(spark, folder))
    kept = toks.filter(~F.col("is_stopword") & (F.length("token") > 1)).select(F.col("token").alias("word"))
    return approx_top_words(kept, kw.TOP_VOCABULARY)


def tfidf_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return kw.tfidf_keywords(canonical(spark, folder), car_models(spark, folder), stopwords(spark, folder))


def lexicon_filter(spark: SparkSession, folder: str) -> DataFrame:
    terms = lexicon(domain_terms(spark, folder), fold_ascii=True)
    return kw.lexicon_filter(canonical(spark, folder), terms).select("comment_id", "entity_id", "matched_terms")


def keyword_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    terms = lexicon(domain_terms(spark, folder), fold_ascii=True)
    return kw.keyword_drilldown(canonical(spark, folder), terms)


def aspect_sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each car is praised and criticised for, by the aspects of the domain lexicon."""
    terms = lexicon(domain_terms(spark, folder).where("aspect is not null"), fold_ascii=True, keep=("aspect",))
    return agg.aspect_sentiment(canonical(spark, folder), car_models(spark, folder), terms)


def rival_mentions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which other cars each car is compared with, and with what sentiment."""
    return agg.rival_mentions(canonical(spark, folder), car_models(spark, folder))


def domain_relevance_scores(spark: SparkSession, folder: str) -> DataFrame:
    terms = lexicon(domain_terms(spark, folder), fold_ascii=False)
    return kw.domain_relevance(canonical(spark, folder), terms)


def all_results_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return run_all_results_refresh(spark, folder, run_dir(spark, "all_results_refresh"))


# --- reference SQL (DuckDB) --------------------------------------------------

_STOP = r"""stop AS (
  SELECT DISTINCT regexp_replace(value, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS word
  FROM stopword_lines)"""
_WORDS = "words AS (SELECT word FROM stop WHERE word <> '' AND NOT starts_with(word, '#'))"
_TOKENS = r"""toks AS (
  SELECT comment_id, entity_id, label, generate_subscripts(t, 1) - 1 AS pos, unnest(t) AS token
  FROM (SELECT comment_id, entity_id, label,
               flatten(list_transform(regexp_extract_all(text, '[A-Za-z0-9]+|\p{Han}+'),
                 lambda r: CASE WHEN regexp_matches(r, '^[A-Za-z0-9]') OR length(r) = 1 THEN [r]
                                ELSE list_transform(range(1, length(r)), lambda i: substr(r, i, 2)) END)) AS t
        FROM canon WHERE has_text)),
marked AS (
  SELECT toks.*, w.word IS NOT NULL AS is_stop,
         w.word IS NULL AND length(token) > 1 AND NOT regexp_matches(token, '^[0-9]+$')
           AND NOT regexp_matches(token, '^[\x00-\x7F]+$') AS is_keyword
  FROM toks LEFT JOIN words w ON w.word = toks.token)"""
_BASE = f"WITH canon AS ({CANONICAL_COMMENTS_SQL}), {_STOP}, {_WORDS}, {_TOKENS}"

STOPWORD_LIST_SQL = f"WITH {_STOP}, {_WORDS} SELECT word FROM words"

COMMENT_TOKENS_SQL = f"{_BASE} SELECT comment_id, CAST(pos AS INTEGER) AS pos, token, is_keyword FROM marked"

_KEYWORD_COUNTS = """counts AS (
  SELECT entity_id, label, token AS word, count(*) AS count FROM marked
  WHERE is_keyword AND label IS NOT NULL AND entity_id IN (SELECT car_id FROM car_models)
  GROUP BY ALL)"""

ENTITY_KEYWORDS_SQL = f"""{_BASE}, {_KEYWORD_COUNTS},
sliced AS (SELECT entity_id, label AS sentiment_type, word, count FROM counts
           UNION ALL SELECT entity_id, 4, word, sum(count) FROM counts GROUP BY entity_id, word),
r AS (SELECT *, row_number() OVER (PARTITION BY entity_id, sentiment_type ORDER BY count DESC, word) AS rank
      FROM sliced)
SELECT entity_id, CAST(sentiment_type AS INTEGER) AS sentiment_type, CAST(rank AS INTEGER) AS rank, word,
       CAST(count AS BIGINT) AS count
FROM r WHERE rank <= 70
"""

CATEGORY_KEYWORDS_SQL = f"""{_BASE}, {_KEYWORD_COUNTS},
bridge AS (
  SELECT car_id AS entity_id, car_type AS category FROM car_models
  UNION ALL SELECT car_id, CASE WHEN power_type = '电动' THEN '新能源' ELSE power_type END FROM car_models),
per_cat AS (SELECT category, label, word, sum(count) AS count FROM counts JOIN bridge USING (entity_id)
            GROUP BY ALL),
sliced AS (SELECT category, label AS sentiment_type, word, count FROM per_cat
           UNION ALL SELECT category, 4, word, sum(count) FROM per_cat GROUP BY category, word),
r AS (SELECT *, row_number() OVER (PARTITION BY category, sentiment_type ORDER BY count DESC, word) AS rank
      FROM sliced)
SELECT category, CAST(sentiment_type AS INTEGER) AS sentiment_type, CAST(rank AS INTEGER) AS rank, word,
       CAST(count AS BIGINT) AS count
FROM r WHERE rank <= 70
"""

CORPUS_VOCABULARY_SQL = f"""{_BASE},
c AS (SELECT token AS word, count(*) AS count FROM marked WHERE NOT is_stop AND length(token) > 1 GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY count DESC, word) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, word, CAST(count AS BIGINT) AS count FROM r WHERE rank <= 500
"""

WORD_DISCOVERY_SQL = f"""WITH canon AS ({CANONICAL_COMMENTS_SQL}), {_STOP}, {_WORDS},
runs AS (SELECT unnest(regexp_extract_all(text, '\\p{{Han}}+')) AS r FROM canon WHERE has_text),
starts AS (SELECT r, unnest(range(1, length(r) + 1)) AS i FROM runs),
grams AS (SELECT substr(r, i, k) AS w, count(*) AS n FROM (SELECT r, i, unnest(range(1, 8)) AS k FROM starts)
          WHERE i + k - 1 <= length(r) GROUP BY 1),
t AS (SELECT sum(n) AS t FROM grams WHERE length(w) = 1),
f AS (SELECT w, n FROM grams, t WHERE length(w) BETWEEN 2 AND 6 AND n >= 10 AND n >= t / 50000.0 AND w NOT IN (SELECT word FROM words)),
cuts AS (SELECT w, n, unnest(range(1, length(w))) AS i FROM f),
c AS (SELECT cuts.w, min(cuts.n * CAST(t AS DOUBLE) / (CAST(a.n AS DOUBLE) * b.n)) AS cohesion FROM cuts
      JOIN grams a ON a.w = substr(cuts.w, 1, i) JOIN grams b ON b.w = substr(cuts.w, i + 1), t GROUP BY 1),
after_ AS (SELECT substr(w, 1, length(w) - 1) AS w, sum(n * ln(n)) AS s FROM grams WHERE length(w) > 2 GROUP BY 1),
before_ AS (SELECT substr(w, 2) AS w, sum(n * ln(n)) AS s FROM grams WHERE length(w) > 2 GROUP BY 1)
SELECT f.w AS word, CAST(n AS BIGINT) AS count, cohesion,
       least(ln(n) - COALESCE(x.s, 0) / n, ln(n) - COALESCE(y.s, 0) / n) AS freedom
FROM f JOIN c USING (w) LEFT JOIN after_ x USING (w) LEFT JOIN before_ y USING (w)
WHERE cohesion >= 30 AND least(ln(n) - COALESCE(x.s, 0) / n, ln(n) - COALESCE(y.s, 0) / n) >= 1
"""

TFIDF_KEYWORDS_SQL = f"""{_BASE},
k AS (SELECT * FROM marked WHERE is_keyword AND entity_id IN (SELECT car_id FROM car_models)),
n AS (SELECT count(DISTINCT comment_id) AS n FROM k),
d AS (SELECT token AS word, count(DISTINCT comment_id) AS df FROM k GROUP BY 1),
t AS (SELECT entity_id, token AS word, count(*) AS tf FROM k GROUP BY 1, 2),
s AS (SELECT entity_id, word, tf, df, tf * ln(n.n / df) AS score FROM t JOIN d USING (word), n),
r AS (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY score DESC, word) AS rank FROM s)
SELECT entity_id, CAST(rank AS INTEGER) AS rank, word, CAST(tf AS BIGINT) AS tf, CAST(df AS BIGINT) AS df, score
FROM r WHERE rank <= 30
"""

_LEXICON_FOLDED = r"""lex AS (
  SELECT DISTINCT lower_ascii AS term FROM (
    SELECT translate(regexp_replace(term, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lower_ascii
    FROM domain_terms) WHERE lower_ascii <> '')"""

_MATCHES = f"""{_LEXICON_FOLDED},
hits AS (
  SELECT c.comment_id, c.entity_id, c.total, l.term
  FROM canon c JOIN lex l
    ON contains(translate(c.text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), l.term)
  WHERE c.has_text)"""

LEXICON_FILTER_SQL = f"""WITH canon AS ({CANONICAL_COMMENTS_SQL}), {_MATCHES}
SELECT comment_id, entity_id, list_sort(list(term)) AS matched_terms FROM hits GROUP BY comment_id, entity_id
"""

KEYWORD_DRILLDOWN_SQL = f"""WITH canon AS ({CANONICAL_COMMENTS_SQL}), {_MATCHES},
r AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY total DESC, comment_id) AS rank FROM hits)
SELECT term, CAST(rank AS INTEGER) AS rank, comment_id, entity_id, total FROM r WHERE rank <= 20
"""

DOMAIN_RELEVANCE_SQL = rf"""{_BASE},
lex AS (
  SELECT DISTINCT t AS term FROM (
    SELECT regexp_replace(term, '^[\t\n\x{{0B}}\f\r \x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+|[\t\n\x{{0B}}\f\r \x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+\z', '', 'g') AS t
    FROM domain_terms) WHERE t <> ''),
h AS (SELECT c.comment_id, count(l.term) AS hits FROM canon c LEFT JOIN lex l ON contains(c.text, l.term)
      WHERE c.has_text GROUP BY 1),
n AS (SELECT comment_id, count(DISTINCT token) AS tokens FROM toks GROUP BY 1)
SELECT h.comment_id, CAST(h.hits AS INTEGER) AS hits, CAST(COALESCE(n.tokens, 0) AS INTEGER) AS tokens,
       least(1.0, h.hits / greatest(COALESCE(n.tokens, 0), 2)) AS relevance
FROM h LEFT JOIN n USING (comment_id)
"""

KEYWORD_CLOUD_WEIGHTS_SQL = f"""
SELECT *, 100.0 * count / max(count) OVER (PARTITION BY selection_type, selection, sentiment_type) AS weight
FROM (SELECT 'car' AS selection_type, CAST(entity_id AS VARCHAR) AS selection, sentiment_type, word, count
      FROM ({ENTITY_KEYWORDS_SQL})
      UNION ALL SELECT 'type', category, sentiment_type, word, count FROM ({CATEGORY_KEYWORDS_SQL}))
"""

ASPECT_SENTIMENT_SQL = rf"""WITH canon AS ({CANONICAL_COMMENTS_SQL}),
lex AS (
  SELECT DISTINCT aspect, translate(regexp_replace(term, '^[\t\n\x{{0B}}\f\r \x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+|[\t\n\x{{0B}}\f\r \x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+\z', '', 'g'),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
  FROM domain_terms WHERE aspect IS NOT NULL),
asp AS (SELECT aspect, list(term) AS terms FROM lex WHERE term <> '' GROUP BY aspect),
hits AS (
  SELECT c.entity_id, a.aspect, c.label FROM canon c, asp a
  WHERE c.has_text AND c.label IS NOT NULL AND len(list_filter(a.terms,
    lambda t: contains(translate(c.text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), t))) > 0),
n AS (SELECT m.car_id AS entity_id, a.aspect, count(*) FILTER (label = 0) AS negative_count,
             count(*) FILTER (label = 1) AS positive_count, count(*) FILTER (label = 2) AS neutral_count,
             count(*) FILTER (label = 3) AS irrelevant_count
      FROM car_models m CROSS JOIN asp a LEFT JOIN hits h ON h.entity_id = m.car_id AND h.aspect = a.aspect GROUP BY 1, 2)
SELECT *, round(100.0 * positive_count / nullif(negative_count + positive_count + neutral_count + irrelevant_count, 0), 2) AS evaluation_rate
FROM n
"""

_FOLD = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

RIVAL_MENTIONS_SQL = f"""WITH canon AS ({CANONICAL_COMMENTS_SQL}),
cars AS (SELECT car_id, {_FOLD.format('car_name')} AS name FROM car_models WHERE car_name <> ''),
pat AS (SELECT '(' || string_agg(regexp_escape(name), '|' ORDER BY length(name) DESC, name) || ')' AS p FROM (SELECT DISTINCT name FROM cars)),
named AS (SELECT DISTINCT comment_id, entity_id, label, unnest(regexp_extract_all({_FOLD.format('text')}, pat.p)) AS name FROM canon, pat WHERE has_text),
m AS (SELECT n.*, r.car_id AS rival_id FROM named n JOIN cars own ON own.car_id = n.entity_id JOIN cars r ON r.name = n.name WHERE r.name <> own.name),
total AS (SELECT entity_id, count(DISTINCT comment_id) AS t FROM m GROUP BY 1)
SELECT entity_id, rival_id, count(*) AS comment_count, count(*) FILTER (label = 0) AS negative_count, count(*) FILTER (label = 1) AS positive_count,
       count(*) FILTER (label = 2) AS neutral_count, count(*) FILTER (label = 3) AS irrelevant_count, 100.0 * count(*) / any_value(t) AS share
FROM m JOIN total USING (entity_id) GROUP BY 1, 2
"""
