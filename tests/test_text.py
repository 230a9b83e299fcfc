"""Cleaning steps and profiles on hand-written rows, odd characters included."""

import pytest
from pyspark.sql import functions as F

from shabda.functions import text as tx

# Each case: input, basic profile, normalising profile, Devanagari profile.
PROFILE_CASES = [
    ("Hello, WORLD! http://a.b/c @u_1 #Tag", "hello world", "hello, world!", ", !"),
    ("मला चहा आवडतो.", "मल चह आवडत", "मला चहा आवडतो.", "मला चहा आवडतो."),
    ("#मराठी छान", "मरठ छन", "#मराठी छान", "ाठी छान"),
    ("www.x.in HTTP://Y घर", "wwwxin httpy घर", "www.x.in http://y घर", "घर"),
    ("घर 😀 🤖  मन", "घर    मन", "घर 😀 🤖  मन", "घर मन"),
    ("घर\u3000मन", "घर\u3000मन", "घर\u3000मन", "घरमन"),
    ("12 १२ घर\u0964", "12 १२ घर", "12 १२ घर\u0964", "१२ घर\u0964"),
    ("\u0958र\u200d घर: मन|", "\u0958र घर मन", "क\u093cर घर\u0903 मन\u0964", "\u0958र घर मन"),
    ("a@b.com", "acom", "a.com", "."),
    (" \t\n", "", "", ""),
    (None, "nan", "nan", None),
]


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    rows = df.select("i", fn("t").alias("o")).orderBy("i").collect()
    return [r.o for r in rows]


@pytest.mark.parametrize("profile,position", [("basic", 1), ("normalized", 2), ("devanagari", 3)])
def test_profiles_golden(spark, profile, position):
    inputs = [c[0] for c in PROFILE_CASES]
    expected = [c[position] for c in PROFILE_CASES]
    assert _apply(spark, inputs, lambda c: tx.clean(c, profile)) == expected


def test_strip_social_keeps_www_and_upper_case_links(spark):
    got = _apply(spark, ["see http://x.y/z now", "www.x.in", "HTTP://X.Y", "mail a@b_c.d",
                         "#tag_1 #मराठी", "http", "@"], tx.strip_social)
    assert got == ["see  now", "www.x.in", "HTTP://X.Y", "mail a.d", " #मराठी", "http", "@"]


def test_strip_urls_needs_a_character_after_the_prefix(spark):
    got = _apply(spark, ["a http b", "a httpx b", "wwwz", "www", "WWW.X", "x\u00a0http://y\u3000z"],
                 tx.strip_urls)
    assert got == ["a http b", "a  b", "", "www", "WWW.X", "x\u00a0\u3000z"]


def test_strip_tags_stops_at_vowel_sign(spark):
    got = _apply(spark, ["#मराठी", "@user_1!", "# x", "@", "a#b"], tx.strip_tags)
    assert got == ["ाठी", "!", "# x", "@", "a"]


def test_strip_emoji_ranges(spark):
    # U+1F600 and the skin tone U+1F3FB are inside the ranges; U+1F916 and ZWJ are not.
    got = _apply(spark, ["a\U0001F600b", "a\U0001F3FBb", "a\U0001F916b", "a\u200db", "a\ufe0fb"],
                 tx.strip_emoji)
    assert got == ["ab", "ab", "a\U0001F916b", "a\u200db", "ab"]


def test_strip_nonword_drops_vowel_signs_and_marks(spark):
    got = _apply(spark, ["मला, चहा!", "a_b-c", "x\u200by", "\u0915\u093c"], tx.strip_nonword)
    assert got == ["मल चह", "a_bc", "xy", "क"]


def test_keep_devanagari(spark):
    got = _apply(spark, ["abc घर, 12?", "घर\u00a0मन", "\ufeffघर\u200d"], tx.keep_devanagari)
    assert got == [" घर, ?", "घर\u00a0मन", "घर"]


def test_squeeze_and_trim_lower(spark):
    assert _apply(spark, ["  a \t\n b\u3000 ", "\u200b x \u200b"], tx.squeeze_whitespace) == \
        ["a b", "\u200b x \u200b"]
    assert _apply(spark, ["\u00a0 Ab  C\n", "\ufeffX "], tx.trim_lower) == ["ab  c", "\ufeffx"]


def test_normalize_marathi_rules(spark):
    cases = {
        "a\ufeffb\u00adc\u200cd\u200de": "abcde",
        "a\u200bb\u00a0c": "a b c",
        "\u201cq\u201d \u2018s\u2019": '"q" \'s\'',
        "\u2018\u2019": '"',
        "a\u2013b\u2014c\u2026": "a-b - c...",
        "\u0972": "\u090f",
        "\u0929\u0958\u095f": "\u0928\u093c\u0915\u093c\u092f\u093c",
        "क: a: |:": "क\u0903 a: \u0964:",
        "क\u200d:": "क\u0903",
    }
    keys = list(cases)
    assert _apply(spark, keys, tx.normalize_marathi) == [cases[k] for k in keys]


def test_page_trim(spark):
    assert _apply(spark, [" hi ", "\ufeff\thi ", "\u0085hi\u001c"], tx.page_trim) == \
        ["hi", "hi", "\u0085hi\u001c"]


def test_cleaning_runs_in_the_jvm(spark):
    df = spark.createDataFrame([("x",)], "t string")
    plan = df.select(tx.clean_devanagari("t"), tx.clean_basic("t"), tx.clean_normalized("t")) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_unknown_profile():
    with pytest.raises(ValueError):
        tx.clean(F.col("t"), "nope")
