"""Reports, chat-message operators and the CSV reader on hand-built rows."""

import pytest

from shabda.functions.text import coerce_text
from shabda.operators import messages as msg
from shabda.operators.metrics import class_report, classification_report, report_summary
from shabda.sources.corpus import read_labelled_csv


def test_class_report_with_unseen_classes(spark):
    truth = ["A", "A", "A", "B", "B", "C"]
    pred = ["A", "A", "B", "B", "D", "B"]
    df = spark.createDataFrame(list(zip(["s"] * 6, truth, pred)), "split string, y string, p string")
    rows = {r.label: r for r in class_report(df, "y", "p", ("split",)).collect()}
    assert rows["A"].precision == pytest.approx(1.0) and rows["A"].recall == pytest.approx(2 / 3)
    assert rows["A"].f1 == pytest.approx(0.8) and rows["A"].support == 3
    assert rows["B"].precision == pytest.approx(1 / 3) and rows["B"].f1 == pytest.approx(0.4)
    assert (rows["C"].precision, rows["C"].recall, rows["C"].f1, rows["C"].support) == (0, 0, 0, 1)
    assert (rows["D"].precision, rows["D"].recall, rows["D"].f1, rows["D"].support) == (0, 0, 0, 0)
    summary = report_summary(class_report(df, "y", "p", ("split",)), ("split",)).collect()[0]
    assert summary.accuracy == pytest.approx(0.5)
    assert summary.macro_precision == pytest.approx(1 / 3)
    assert summary.macro_recall == pytest.approx(0.291667, abs=1e-6)
    assert summary.macro_f1 == pytest.approx(0.3)
    assert summary.weighted_precision == pytest.approx(0.611111, abs=1e-6)
    assert summary.weighted_recall == pytest.approx(0.5)
    assert summary.weighted_f1 == pytest.approx(0.533333, abs=1e-6)
    assert summary.support == 6
    full = {r.label: r for r in classification_report(df, "y", "p", ("split",)).collect()}
    assert set(full) == {"A", "B", "C", "D", "macro avg", "weighted avg", "accuracy"}
    assert full["accuracy"].precision is None and full["accuracy"].f1 == pytest.approx(0.5)
    assert full["macro avg"].support == 6 and full["weighted avg"].f1 == pytest.approx(0.533333, abs=1e-6)


def test_page_guard(spark):
    df = spark.createDataFrame([(1, 1, " hi "), (1, 2, "\t"), (1, 3, ""), (1, 4, None)],
                               "session_id long, seq int, text string")
    rows = msg.page_submissions(df).collect()
    assert [(r.seq, r.text) for r in rows] == [(1, "hi")]


def _session(spark, texts):
    rows = [(7, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "session_id long, seq int, text string")


def test_cut_at_stop_words(spark):
    df = _session(spark, ["hi", " exit", "Quit", "EXIT", "bye"])
    exit_only = msg.cut_at_stop(df, msg.EXIT_STOPS).orderBy("seq").collect()
    assert [r.text for r in exit_only] == ["hi", " exit", "Quit"]
    both = msg.cut_at_stop(df, msg.EXIT_QUIT_STOPS).orderBy("seq").collect()
    assert [r.text for r in both] == ["hi", " exit"]
    starts_with_stop = _session(spark, ["exit", "hello"])
    assert msg.cut_at_stop(starts_with_stop, msg.EXIT_STOPS).count() == 0
    nulls = _session(spark, [None, "exit."])
    assert msg.cut_at_stop(nulls, msg.EXIT_STOPS).count() == 2


def test_keyword_rules(spark):
    rules_df = spark.createDataFrame(
        [(1, 1, "hate", "hate", "r1"), (2, 2, "angry", "anger", "r2"),
         (3, 3, "happy", "happiness", "r3"), (4, 99, None, "fallback", "r4")],
        "rule_id int, priority int, keyword string, tag string, reply string")
    rules = msg.load_rules(rules_df)
    df = spark.createDataFrame([(t,) for t in ["whatever", "happy but angry", "unhappy", "HATE",
                                               "hateful", "Happy"]], "text string")
    tags = [r.t for r in df.select(msg.keyword_tag("text", rules).alias("t")).collect()]
    assert tags == ["hate", "anger", "happiness", "fallback", "hate", "fallback"]
    replies = [r.t for r in df.select(msg.keyword_reply("text", rules).alias("t")).collect()]
    assert replies == ["r1", "r2", "r3", "r4", "r1", "r4"]


# A made-up CSV export: quoted commas and quotes, an embedded newline, a missing-value
# word, an empty field, a blank line and a backslash.
CSV_TEXT = 'text,label\n"a ""q"", b",X\n"l1\nl2",Y\nNA,X\n,Y\n\n"c\\d",X\n'


def test_csv_reader(spark, scratch):
    path = f"{scratch}/corpus.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(CSV_TEXT)
    df = read_labelled_csv(spark, path, "text string, label string", text_columns=["text"])
    rows = df.collect()
    assert [r.text for r in rows] == ['a "q", b', "l1\nl2", None, None, "c\\d"]
    assert [r.label for r in rows] == ["X", "Y", "X", "Y", "X"]
    coerced = [r.t for r in df.select(coerce_text("text").alias("t")).collect()]
    assert coerced == ['a "q", b', "l1\nl2", "nan", "nan", "c\\d"]


def test_csv_reader_fails_on_bad_type(spark, scratch):
    path = f"{scratch}/emotion.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Tweet,Label\nhello,1\nbye,x\n")
    df = read_labelled_csv(spark, path, "Tweet string, Label int", text_columns=["Tweet"],
                           rename={"Tweet": "tweet", "Label": "label"})
    assert df.columns == ["tweet", "label"]
    with pytest.raises(Exception):
        df.collect()
