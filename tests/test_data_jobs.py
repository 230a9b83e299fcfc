"""Jobs without reference SQL, checked on the small tables against brute force or their
own invariants: logistic scoring, sketches, model storage and the chat bots."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shabda.functions.text import clean_basic
from shabda.functions.tokens import tokenize
from shabda.plans import chat_jobs, feed_jobs, hate_nb_jobs, logistic_jobs
from shabda.plans.models import EMOTION_LR, HATE_LR, HATE_NB, load_model, saved_model, train_model
from shabda.operators import profiling
from shabda.operators.logistic import LogisticTextModel
from shabda.operators.naive_bayes import NaiveBayesTextModel
from shabda.operators.persist import fingerprint
from shabda.sources import tables as tb


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")


def test_train_and_save_models_describes_and_reloads(spark, small):
    rows = {r.model: r for r in hate_nb_jobs.train_and_save_models(spark, small).collect()}
    assert set(rows) == {"hate_nb", "hate_lr", "emotion_lr"}
    assert rows["hate_nb"].classes == ["HOF", "NOT"]
    assert rows["emotion_lr"].classes == ["-1", "0", "1"]
    posts = tb.hate_posts(spark, small).count()
    train = tb.hate_posts(spark, small).filter("split = 'train'").count()
    assert rows["hate_nb"].n_docs == train + tb.hate_augment(spark, small).count()
    assert rows["hate_lr"].n_docs == train and posts > train
    nb = load_model(spark, small, HATE_NB)
    reloaded = NaiveBayesTextModel.load(spark, saved_model(spark, small, HATE_NB))
    tweets = tb.distinct_tweets(tb.raw_tweets(spark, small).select("tweet_id", "tweet"))
    a = nb.transform(tweets, "tweet").select("tweet_id", "nb_scores").orderBy("tweet_id").collect()
    b = reloaded.transform(tweets, "tweet").select("tweet_id", "nb_scores").orderBy("tweet_id").collect()
    assert a == b
    lr = LogisticTextModel.load(spark, saved_model(spark, small, EMOTION_LR))
    assert lr.labels.labels == (-1, 0, 1)


def test_lr_predict_probabilities(spark, small):
    rows = logistic_jobs.lr_predict(spark, small).collect()
    valid = tb.emotion_tweets(spark, small).filter("split = 'validation'").count()
    assert len(rows) == valid
    for r in rows:
        probs = [r.prob_neg, r.prob_neu, r.prob_pos]
        assert sum(probs) == pytest.approx(1.0, abs=1e-9)
        best = max(probs)
        if sorted(probs)[-2] < best - 1e-6:
            assert r.prediction == ["-1", "0", "1"][probs.index(best)]


def test_lr_predict_binary_threshold(spark, small):
    for r in logistic_jobs.lr_predict_binary(spark, small).collect():
        if abs(r.prob_not - 0.5) > 1e-6:
            assert r.prediction == ("NOT" if r.prob_not > 0.5 else "HOF")


def test_lr_fit_binary_gradient(spark, small):
    model = load_model(spark, small, HATE_LR)
    coefs = {r.term: r.coef for r in logistic_jobs.lr_fit_binary(spark, small).collect()}
    train = tb.hate_posts(spark, small).filter("split = 'train'")
    feats = train.select((F.col("label") == "NOT").cast("double").alias("y"),
                         model.spec.terms("text").alias("_lr_terms"))
    for stage in model.pipeline.stages[:-1]:
        feats = stage.transform(feats)
    data = feats.select("y", "_lr_features").collect()
    terms = model.vocabulary.terms
    w = np.array([coefs[t] for t in terms])
    b = coefs["(intercept)"]
    x = np.zeros((len(data), len(terms)))
    for i, r in enumerate(data):
        x[i, r._lr_features.indices] = r._lr_features.values
    y = np.array([r.y for r in data])
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad = np.concatenate([x.T @ (p - y) + w, [np.sum(p - y)]])
    assert np.abs(grad).max() < 1e-4


def test_lr_fit_multiclass_is_centred(spark, small):
    rows = logistic_jobs.lr_fit_multiclass(spark, small).collect()
    by_term = {}
    for r in rows:
        by_term.setdefault(r.term, []).append(r.coef)
    assert all(len(v) == 3 for v in by_term.values())
    assert all(abs(sum(v)) < 1e-6 for v in by_term.values())


def test_scoring_rollups_add_up(spark, small):
    distinct = tb.distinct_tweets(tb.raw_tweets(spark, small)).count()
    agreement = logistic_jobs.hate_model_agreement(spark, small).collect()
    assert sum(r.n for r in agreement) == distinct
    mix = logistic_jobs.daily_emotion_mix(spark, small).collect()
    assert sum(r.n_tweets for r in mix) == distinct
    per_day = {}
    for r in mix:
        per_day[r.day] = per_day.get(r.day, 0.0) + r.share
    assert all(v == pytest.approx(1.0) for v in per_day.values())
    scored = logistic_jobs.score_tweets_batch(spark, small)
    assert scored.count() == distinct == scored.select("tweet_id").distinct().count()
    matrix = logistic_jobs.emotion_confusion_matrix(spark, small).collect()
    assert sum(r.n for r in matrix) == tb.emotion_tweets(spark, small).filter("split = 'validation'").count()


def test_chat_bot_uses_kept_messages_only(spark, small):
    kept = {(r.session_id, r.seq) for r in chat_jobs.cut_at_exit(spark, small).collect()}
    bot = chat_jobs.chat_bot_replies(spark, small).collect()
    assert {(r.session_id, r.seq) for r in bot} == kept
    scored = {(r.session_id, r.seq): (r.emotion, r.hate)
              for r in chat_jobs.score_messages(spark, small).collect()}
    assert all(scored[(r.session_id, r.seq)] == (r.emotion, r.hate) for r in bot)
    normalized = chat_jobs.chat_bot_replies_normalized(spark, small).collect()
    assert {(r.session_id, r.seq) for r in normalized} <= kept
    assert all(r.hate in ("HOF", "NOT") and r.emotion in ("-1", "0", "1") for r in normalized)


def _exact_tokens(spark, data_dir):
    tweets = tb.distinct_tweets(tb.raw_tweets(spark, data_dir))
    return tweets.select("split", "posted_at", F.explode(tokenize(clean_basic("tweet"))).alias("token"))


def test_approx_distinct_within_five_percent(spark, medium):
    got = {(r.split, r.month): r for r in feed_jobs.approx_distinct_terms(spark, medium).collect()}
    exact = (_exact_tokens(spark, medium).withColumn("month", tb.utc_month("posted_at"))
             .groupBy("split", "month").agg(F.countDistinct("token").alias("n")).collect())
    for r in exact:
        assert abs(got[(r.split, r.month)].approx_terms - r.n) <= 0.05 * r.n
    tweets = (tb.distinct_tweets(tb.raw_tweets(spark, medium)).withColumn("month", tb.utc_month("posted_at"))
              .groupBy("split", "month").count().collect())
    assert {(r.split, r.month): r["count"] for r in tweets} == {k: v.n_tweets for k, v in got.items()}


def test_frequent_terms_bounds(spark, medium):
    reported = {r.term: r.est_count for r in feed_jobs.approx_frequent_terms(spark, medium).collect()}
    counts = {r.token: r["count"] for r in _exact_tokens(spark, medium).groupBy("token").count().collect()}
    total = sum(counts.values())
    for term, n in counts.items():
        if n >= 0.001 * total:
            assert term in reported
        if n < 0.0005 * total:
            assert term not in reported
    for term, est in reported.items():
        assert abs(est - counts[term]) <= 0.0001 * total


def test_length_quantiles_rank_error(spark, medium):
    rows = feed_jobs.approx_text_length_quantiles(spark, medium).collect()
    lengths = {}
    tweets = tb.distinct_tweets(tb.raw_tweets(spark, medium)).filter(F.col("tweet").isNotNull())
    for r in tweets.select("split", F.length("tweet").alias("n")).collect():
        lengths.setdefault(r.split, []).append(r.n)
    for r in rows:
        values = sorted(lengths[r.split])
        n = len(values)
        assert r.n == n
        below = sum(1 for v in values if v < r.approx_chars)
        at_most = sum(1 for v in values if v <= r.approx_chars)
        target = r.q * n
        assert below - 0.01 * n <= target <= at_most + 0.01 * n
    assert len(rows) == 3 * len(lengths)


def test_hate_lr_top_terms(spark, small):
    rows = logistic_jobs.hate_lr_top_terms(spark, small).collect()
    by_label = {}
    for r in rows:
        by_label.setdefault(r.label, []).append(r)
    assert set(by_label) == {"HOF", "NOT"}
    for label, items in by_label.items():
        items.sort(key=lambda r: r.rank)
        assert [r.rank for r in items] == list(range(1, len(items) + 1))
        strength = [(-r.coef if label == "HOF" else r.coef) for r in items]
        assert strength == sorted(strength, reverse=True)


def test_session_emotion_summary(spark, small):
    summary = chat_jobs.session_emotion_summary(spark, small).collect()
    replies = chat_jobs.chat_bot_replies(spark, small).collect()
    assert sum(r.n_scored for r in summary) == len(replies)
    for r in summary:
        assert r.n_negative + r.n_neutral + r.n_positive == r.n_scored
    last = {}
    for r in replies:
        if r.session_id not in last or r.seq > last[r.session_id][0]:
            last[r.session_id] = (r.seq, r.emotion)
    assert {r.session_id: r.last_emotion for r in summary} == {k: v[1] for k, v in last.items()}


def _features(model, df, text_col):
    feats = df.select("tweet_id", model.spec.terms(text_col).alias("_lr_terms"))
    for stage in model.pipeline.stages[:-1]:
        feats = stage.transform(feats)
    rows = feats.select("tweet_id", "_lr_features").collect()
    x = np.zeros((len(rows), model.vocabulary.size))
    for i, r in enumerate(rows):
        x[i, r._lr_features.indices] = r._lr_features.values
    return [r.tweet_id for r in rows], x


def test_batch_scores_match_numpy(spark, small):
    """Emotion and hate probabilities recomputed from the reported weights."""
    emotion = load_model(spark, small, EMOTION_LR)
    hate = load_model(spark, small, HATE_LR)
    tweets = tb.distinct_tweets(tb.raw_tweets(spark, small).select("tweet_id", "tweet"))
    scored = {r.tweet_id: r for r in logistic_jobs.score_tweets_batch(spark, small).collect()}

    weights = {}
    for r in logistic_jobs.lr_fit_multiclass(spark, small).collect():
        weights.setdefault(r.label, {})[r.term] = r.coef
    labels = ["-1", "0", "1"]
    ids, x = _features(emotion, tweets, "tweet")
    w = np.array([[weights[lab][t] for t in emotion.vocabulary.terms] for lab in labels])
    b = np.array([weights[lab]["(intercept)"] for lab in labels])
    z = x @ w.T + b
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    for tid, probs in zip(ids, p):
        row = scored[tid]
        assert row.emotion_prob == pytest.approx(probs.max(), abs=1e-9)
        top = np.sort(probs)
        if top[-1] - top[-2] > 1e-6:
            assert row.emotion == labels[int(probs.argmax())]

    coefs = {r.term: r.coef for r in logistic_jobs.lr_fit_binary(spark, small).collect()}
    ids, x = _features(hate, tweets, "tweet")
    wb = np.array([coefs[t] for t in hate.vocabulary.terms])
    prob_not = 1 / (1 + np.exp(-(x @ wb + coefs["(intercept)"])))
    for tid, pn in zip(ids, prob_not):
        row = scored[tid]
        assert row.hof_prob == pytest.approx(1 - pn, abs=1e-9)
        if abs(pn - 0.5) > 1e-6:
            assert row.hate == ("NOT" if pn > 0.5 else "HOF")


def test_retraining_publishes_a_new_model_last(spark, small, monkeypatch):
    train_model(spark, small, HATE_NB)
    before = saved_model(spark, small, HATE_NB)

    def broken(self, *args):
        raise OSError("disk full")

    with monkeypatch.context() as patched:
        patched.setattr(NaiveBayesTextModel, "save", broken)
        with pytest.raises(OSError):
            train_model(spark, small, HATE_NB)
    assert saved_model(spark, small, HATE_NB) == before
    train_model(spark, small, HATE_NB)
    assert saved_model(spark, small, HATE_NB) > before


def test_a_changed_file_changes_the_fingerprint(spark, scratch):
    os.makedirs(f"{scratch}/t/part=1")
    for text in ("aa", "bb"):
        with open(f"{scratch}/t/part=1/f", "w") as f:
            f.write(text)
        os.utime(f"{scratch}/t/part=1/f", (1, 1 if text == "aa" else 9))
        if text == "aa":
            first = fingerprint(spark, [f"{scratch}/t"])
            assert fingerprint(spark, [f"{scratch}/t"]) == first
    assert fingerprint(spark, [f"{scratch}/t"]) != first


def test_hateful_bursts(spark):
    counts = {(1, 0): 2, (1, 3): 2, (1, 5): 7, (1, 9): 6, (2, 0): 50, (3, 0): 1, (3, 1): 1, (3, 2): 4, (3, 7): 3}
    rows = [(a, f"2026-02-01 {h:02d}:{i % 60:02d}:00", "HOF") for (a, h), n in counts.items() for i in range(n)]
    rows += [(3, f"2026-02-01 05:{i:02d}:00", "NOT") for i in range(30)]
    df = spark.createDataFrame(rows, "author_id long, posted_at string, label string")
    found = hate_nb_jobs.hateful_bursts(df.withColumn("posted_at", F.to_timestamp("posted_at"))).collect()
    assert found == []
    more = df.union(df.filter("author_id = 3 and hour(posted_at) = 2").withColumn("author_id", F.lit(3).cast("long")))
    found = hate_nb_jobs.hateful_bursts(more.withColumn("posted_at", F.to_timestamp("posted_at"))).collect()
    assert [(r.author_id, r.hour_start.hour, r.n_hof, r.median_hof) for r in found] == [(3, 2, 8, 2.0)]


def test_burst_report_reads_every_account(spark, small):
    for r in hate_nb_jobs.author_burst_report(spark, small).collect():
        assert r.n_hof > 3 * r.median_hof >= 3


def test_normalized_report_has_the_same_support(spark, small):
    reports = [{(r.split, r.label): r.support for r in job(spark, small).collect()}
               for job in (hate_nb_jobs.nb_normalized_report, hate_nb_jobs.hate_nb_train_report)]
    assert ("test", "accuracy") in reports[0]
    assert all(reports[0][k] == reports[1][k] for k in reports[0].keys() & reports[1].keys())


def test_session_trajectories_follow_the_replies(spark, small):
    replies = {}
    for r in chat_jobs.chat_bot_replies(spark, small).orderBy("session_id", "seq").collect():
        replies.setdefault(r.session_id, []).append((r.emotion, r.hate))
    rows = chat_jobs.session_emotion_trajectory(spark, small).collect()
    assert len(rows) == tb.chat_messages(spark, small).select("session_id").distinct().count()
    for r in rows:
        steps = replies.get(r.session_id, [])
        assert (r.n_kept, r.emotions) == (len(steps), [e for e, _ in steps])
        assert (r.last_emotion, r.last_hate) == (steps[-1] if steps else (None, None))
        assert r.ends_badly == bool(steps and (steps[-1][0] == "-1" or steps[-1][1] == "HOF"))
    assert {r.share_ends_badly for r in rows} == {sum(r.ends_badly for r in rows) / len(rows)}


def test_label_noise_of_small_groups(spark):
    train = spark.createDataFrame(
        [("x", "HOF"), ("x", "NOT"), ("y", "HOF"), ("y", "NOT"), ("y", "NOT"), ("z", "HOF"), ("", "HOF"), ("", "NOT"),
         (None, "HOF"), ("v", "HOF"), ("v", "HOF"), ("v", "NOT"), ("v", "NOT")], "clean_text string, label string")
    posts = train.withColumn("post_id", F.monotonically_increasing_id())
    found = profiling.label_noise(posts, train).collect()
    assert sorted((r.clean_text, r.label, r.majority_label, r.n_copies, r.n_majority) for r in found) == [
        ("v", "HOF", "NOT", 3, 2), ("v", "HOF", "NOT", 3, 2), ("v", "NOT", "HOF", 3, 2), ("v", "NOT", "HOF", 3, 2),
        ("x", "HOF", "NOT", 1, 1), ("x", "NOT", "HOF", 1, 1), ("y", "HOF", "NOT", 2, 2)]
