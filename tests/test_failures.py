"""Jobs that must fail on bad input do fail. All rows here are made up for the tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shabda.plans import corpus_jobs


def _write_tables(folder, posts, augment, emotion):
    pq.write_table(pa.table({"post_id": pa.array([p[0] for p in posts], pa.int64()),
                             "split": [p[1] for p in posts],
                             "text": [p[2] for p in posts],
                             "label": [p[3] for p in posts]}), f"{folder}/hate_posts.parquet")
    pq.write_table(pa.table({"aug_id": pa.array([a[0] for a in augment], pa.int64()),
                             "text": [a[1] for a in augment],
                             "label": [a[2] for a in augment]}), f"{folder}/hate_augment.parquet")
    pq.write_table(pa.table({"tweet_id": pa.array([e[0] for e in emotion], pa.int64()),
                             "split": [e[1] for e in emotion],
                             "tweet": [e[2] for e in emotion],
                             "label": pa.array([e[3] for e in emotion], pa.int32())}),
                   f"{folder}/emotion_tweets.parquet")


GOOD_POSTS = [(1, "train", "घर मन", "HOF"), (2, "train", "मन", "NOT"), (3, "valid", None, "NOT"),
              (4, "test", "  ", "HOF")]
AUGMENT = [(10, "राग राग", "HOF"), (11, "राग राग", "HOF")]
EMOTION = [(20, "train", "a", -1), (21, "train", "b", 0), (22, "train", "c", 1),
           (23, "validation", None, 0)]


def test_profile_of_clean_tables(spark, scratch):
    _write_tables(scratch, GOOD_POSTS, AUGMENT, EMOTION)
    rows = {(r.corpus, r.split, r.label): r for r in corpus_jobs.corpus_profile(spark, scratch).collect()}
    assert rows[("augment", "train", "HOF")].n_rows == 2
    assert rows[("augment", "train", "HOF")].n_distinct == 1
    assert rows[("hate", "valid", "NOT")].n_null == 1
    assert rows[("hate", "test", "HOF")].n_blank == 1
    assert rows[("emotion", "validation", "0")].max_chars == 0


def test_profile_fails_on_unknown_label(spark, scratch):
    posts = GOOD_POSTS + [(5, "valid", "x", "MAYBE")]
    _write_tables(scratch, posts, AUGMENT, EMOTION)
    with pytest.raises(Exception, match="unknown label"):
        corpus_jobs.corpus_profile(spark, scratch).collect()


def test_profile_fails_with_one_training_class(spark, scratch):
    emotion = [(20, "train", "a", 1), (21, "train", "b", 1), (23, "validation", "c", 1)]
    _write_tables(scratch, GOOD_POSTS, AUGMENT, emotion)
    with pytest.raises(Exception, match="fewer than two training classes"):
        corpus_jobs.corpus_profile(spark, scratch).collect()


def test_profile_fails_on_null_training_label(spark, scratch):
    posts = GOOD_POSTS + [(6, "train", "x", None)]
    _write_tables(scratch, posts, AUGMENT, EMOTION)
    with pytest.raises(Exception, match="NULL"):
        corpus_jobs.corpus_profile(spark, scratch).collect()


def test_encode_fails_on_label_unseen_in_training(spark, scratch):
    emotion = EMOTION + [(24, "validation", "d", 7)]
    _write_tables(scratch, GOOD_POSTS, AUGMENT, emotion)
    with pytest.raises(Exception, match="not in the training dictionary"):
        corpus_jobs.label_encode(spark, scratch).collect()
