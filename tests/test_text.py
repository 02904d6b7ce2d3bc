"""Column expressions for cleaning and tokenising, on small hand-made rows."""

from pyspark.sql import functions as F

from revlens.functions.text import parse_count, parse_int_code, strip_ws, tokens
from revlens.sources.wordlists import lexicon, stopword_list


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_parse_count_rules(spark):
    values = ["12", "1,234", "1.2万", "-5", "1.2.3", "", None, "１２", " 7 ", "n/a", "-", "372,918"]
    assert _one(spark, parse_count, values) == [12.0, 1234.0, 1.2, 5.0, 0.0, 0.0, 0.0, 12.0, 7.0, 0.0, 0.0, 372918.0]


def test_strip_removes_unicode_whitespace(spark):
    values = ["\t padded 　", "\n", "a b", None, " x "]
    assert _one(spark, strip_ws, values) == ["padded", "", "a b", None, "x"]


def test_label_codes(spark):
    values = ["0", " 1", "2.0", "1 ", "3", "", None, "x", "?", "正面", "7", "-1", "0.0", "2.5"]
    assert _one(spark, parse_int_code, values) == [0, 1, 2, 1, 3, None, None, None, None, None, None, None, 0, None]


def test_tokens_ascii_runs_and_han_pairs(spark):
    got = _one(spark, tokens, ["座椅舒服A柱HUD 2024，好", "好", "", None, "カタカナ漢字"])
    assert got[0] == ["座椅", "椅舒", "舒服", "A", "柱", "HUD", "2024", "好"]
    assert got[1] == ["好"]
    assert got[2] == []
    assert got[3] is None
    assert got[4] == ["漢字"]


def test_stopword_list_cleaning(spark):
    # made-up word-list lines with comments, blanks and padding
    lines = spark.createDataFrame([(1, "# comment"), (2, ""), (3, "\t的"), (4, "的 "), (5, "The"), (6, "the"),
                                   (7, "  "), (8, "#也")], "line_no int, value string")
    assert sorted(r.word for r in stopword_list(lines).collect()) == ["The", "the", "的"]


def test_lexicon_folding(spark):
    terms = spark.createDataFrame([(" HUD",), ("hud",), ("座椅",), ("  ",), ("Hud ",)], "term string")
    assert sorted(r.term for r in lexicon(terms, fold_ascii=True).collect()) == ["hud", "座椅"]
    assert sorted(r.term for r in lexicon(terms).collect()) == ["HUD", "Hud", "hud", "座椅"]
