"""Physical plans: scoring is row-local JVM work, and scans read only what they need."""

from pyspark.sql import functions as F

from shabda.operators.features import FeatureSpec
from shabda.operators.logistic import fit_logistic
from shabda.operators.naive_bayes import fit_naive_bayes
from shabda.plans.moderation_jobs import explain_label

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")
TRAIN = [("aa aa bb", "HOF"), ("aa bb", "HOF"), ("bb cc", "NOT"), ("cc dd", "NOT"), ("cc", "NOT")]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_naive_bayes_scoring_is_row_local(spark, scratch):
    train = spark.createDataFrame(TRAIN, "text string, label string")
    model = fit_naive_bayes(train, "text", "label",
                            FeatureSpec("basic", ngram_max=3, max_features=100, min_df=2, sublinear=True))
    path = f"{scratch}/docs"
    spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TRAIN)], "id long, text string") \
        .write.parquet(path)
    plan = _plan(model.transform(spark.read.parquet(path), "text"))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_logistic_scoring_is_row_local(spark, scratch):
    train = spark.createDataFrame(TRAIN, "text string, label string")
    model = fit_logistic(train, "text")
    path = f"{scratch}/docs"
    spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TRAIN)], "id long, text string") \
        .write.parquet(path)
    plan = _plan(model.transform(spark.read.parquet(path), "text", "lr_"))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_prunes_columns_and_pushes_filters(spark, scratch):
    path = f"{scratch}/posts"
    spark.createDataFrame([(1, "train", "x", "HOF"), (2, "valid", "y", "NOT")],
                          "post_id long, split string, text string, label string").write.parquet(path)
    df = spark.read.parquet(path).filter(F.col("split") == "valid").select("post_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(split), EqualTo(split,valid)]" in plan
    assert "ReadSchema: struct<post_id:bigint,split:string>" in plan


def test_scoring_cleans_and_splits_each_text_once(spark, scratch):
    train = spark.createDataFrame(TRAIN, "text string, label string")
    model = fit_naive_bayes(train, "text", "label", FeatureSpec("basic", ngram_max=3, max_features=100))
    path = f"{scratch}/docs"
    spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TRAIN)], "id long, text string").write.parquet(path)
    docs = spark.read.parquet(path)
    for scored in (model.transform(docs, "text"), explain_label(model, docs, "id", "text", "HOF", "NOT")):
        plan = scored._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_extract_all") == 1
        assert plan.count("UDF(") == 1
