"""Word-vector jobs: parse the vector file and find each word's nearest words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import neighbours as nb
from revlens.plans.common import run_dir
from revlens.sources.tables import read_table
from revlens.sources.vectors import word_vectors


def vector_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vector_lines")


def vectors(spark: SparkSession, folder: str) -> DataFrame:
    return word_vectors(vector_lines(spark, folder))


def word_vector_load(spark: SparkSession, folder: str) -> DataFrame:
    return vectors(spark, folder)


def stored_vectors(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """The word vectors, parsed once and written below ``output``."""
    vectors(spark, folder).write.parquet(f"{output}/vectors")
    return spark.read.parquet(f"{output}/vectors")


def nearest_words(spark: SparkSession, folder: str) -> DataFrame:
    return nb.nearest_words(stored_vectors(spark, folder, run_dir(spark, "nearest_words")))


def approx_nearest_words(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours found through a stored index of the vocabulary, which later searches can use again."""
    output = run_dir(spark, "approx_nearest_words")
    nb.build_index(stored_vectors(spark, folder, output), f"{output}/index")
    return nb.search_index(spark, f"{output}/index")


def word_pair_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """How close in meaning the word pairs of table ``word_pairs`` are; words are looked up exactly as stored."""
    pairs = read_table(spark, folder, "word_pairs").select("pair_id", "word_a", "word_b")
    return nb.pair_similarity(vectors(spark, folder), pairs)


# --- reference SQL (DuckDB) --------------------------------------------------

_PARSED = r"""hdr AS (SELECT CAST(string_split(line, ' ')[2] AS INTEGER) AS d FROM vector_lines WHERE line_no = 1),
f AS (SELECT line_no, string_split(regexp_replace(line, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), ' ') AS parts
      FROM vector_lines WHERE line_no > 1),
ok AS (SELECT line_no, parts[1] AS word, parts[2:] AS vals FROM f, hdr
       WHERE len(parts) = hdr.d + 1
         AND len(list_filter(parts[2:], lambda v: NOT regexp_matches(v, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'))) = 0),
vec AS (SELECT word, arg_max(list_transform(vals, lambda v: CAST(v AS FLOAT)), line_no) AS vector FROM ok GROUP BY word)"""

WORD_VECTOR_LOAD_SQL = f"WITH {_PARSED} SELECT word, vector FROM vec"

WORD_PAIR_SIMILARITY_SQL = f"""WITH {_PARSED},
u AS (SELECT word, CAST(vector AS DOUBLE[]) AS v FROM vec
      WHERE list_sum(list_transform(vector, lambda x: CAST(x AS DOUBLE) * x)) > 0)
SELECT p.pair_id, p.word_a, p.word_b, list_cosine_similarity(a.v, b.v) AS similarity
FROM word_pairs p LEFT JOIN u a ON a.word = p.word_a LEFT JOIN u b ON b.word = p.word_b
"""

NEAREST_WORDS_SQL = f"""WITH {_PARSED},
u AS (SELECT word, CAST(vector AS DOUBLE[]) AS v FROM vec
      WHERE list_sum(list_transform(vector, lambda x: CAST(x AS DOUBLE) * x)) > 0),
p AS (SELECT a.word, b.word AS neighbour, list_cosine_similarity(a.v, b.v) AS similarity
      FROM u a JOIN u b ON a.word <> b.word),
r AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY similarity DESC, neighbour) AS rank FROM p)
SELECT word, CAST(rank AS INTEGER) AS rank, neighbour, similarity FROM r WHERE rank <= 5 AND similarity >= 0.7
"""
