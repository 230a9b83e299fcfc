"""The catalogue of jobs by name, each a function (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shabda.plans import (chat_jobs, cleaning_jobs, corpus_jobs, evaluation_jobs, feature_jobs, feed_jobs,
                          hate_nb_jobs, logistic_jobs, moderation_jobs)
from shabda.streaming import chat_streams, tweet_streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Loading and corpus layout
    "corpus_layout_union": corpus_jobs.corpus_layout_union,
    "augment_union_all": corpus_jobs.augment_union_all,
    "coerce_text": cleaning_jobs.coerce_text,
    # Cleaning
    "strip_social": cleaning_jobs.strip_social,
    "strip_urls": cleaning_jobs.strip_urls,
    "strip_tags": cleaning_jobs.strip_tags,
    "strip_emoji": cleaning_jobs.strip_emoji,
    "strip_nonword": cleaning_jobs.strip_nonword,
    "keep_devanagari": cleaning_jobs.keep_devanagari,
    "squeeze_whitespace": cleaning_jobs.squeeze_whitespace,
    "trim_lower": cleaning_jobs.trim_lower,
    "normalize_marathi": cleaning_jobs.normalize_marathi,
    "clean_basic": cleaning_jobs.clean_basic,
    "clean_normalized": cleaning_jobs.clean_normalized,
    "clean_devanagari": cleaning_jobs.clean_devanagari,
    "tweets_clean_load": cleaning_jobs.tweets_clean_load,
    # Labels
    "label_dictionary": corpus_jobs.label_dictionary,
    "label_encode": corpus_jobs.label_encode,
    "label_decode": corpus_jobs.label_decode,
    # Features
    "tokenize": feature_jobs.tokenize,
    "word_ngrams": feature_jobs.word_ngrams,
    "term_stats": feature_jobs.term_stats,
    "vocabulary_top_k": feature_jobs.vocabulary_top_k,
    "idf_weights": feature_jobs.idf_weights,
    "term_counts": feature_jobs.term_counts,
    "tfidf_unigram": feature_jobs.tfidf_unigram,
    "tfidf_sublinear": feature_jobs.tfidf_sublinear,
    "emotion_vocabulary_top_k": feature_jobs.emotion_vocabulary_top_k,
    "oov_rate": feature_jobs.oov_rate,
    "tweet_vocabulary_drift": feature_jobs.tweet_vocabulary_drift,
    # Naive Bayes
    "train_and_save_models": hate_nb_jobs.train_and_save_models,
    "hate_nb_train_report": hate_nb_jobs.hate_nb_train_report,
    "nb_normalized_report": hate_nb_jobs.nb_normalized_report,
    "nb_fit": hate_nb_jobs.nb_fit,
    "nb_predict": hate_nb_jobs.nb_predict,
    "class_report": hate_nb_jobs.class_report,
    "report_summary": hate_nb_jobs.report_summary_job,
    "confusion_matrix": hate_nb_jobs.confusion_matrix,
    "top_terms_per_class": hate_nb_jobs.top_terms_per_class,
    "augmentation_ablation": hate_nb_jobs.augmentation_ablation,
    "score_sentences": hate_nb_jobs.score_sentences,
    "author_hate_share": hate_nb_jobs.author_hate_share,
    "author_burst_report": hate_nb_jobs.author_burst_report,
    # Logistic regression
    "hate_lr_train_report": logistic_jobs.hate_lr_train_report,
    "hate_lr_normalized_report": logistic_jobs.hate_lr_normalized_report,
    "emotion_lr_train_report": logistic_jobs.emotion_lr_train_report,
    "emotion_lr_normalized_report": logistic_jobs.emotion_lr_normalized_report,
    "lr_fit_binary": logistic_jobs.lr_fit_binary,
    "lr_fit_multiclass": logistic_jobs.lr_fit_multiclass,
    "lr_predict": logistic_jobs.lr_predict,
    "lr_predict_binary": logistic_jobs.lr_predict_binary,
    "emotion_confusion_matrix": logistic_jobs.emotion_confusion_matrix,
    "hate_lr_top_terms": logistic_jobs.hate_lr_top_terms,
    "score_tweets_batch": logistic_jobs.score_tweets_batch,
    "hate_model_agreement": logistic_jobs.hate_model_agreement,
    "daily_emotion_mix": logistic_jobs.daily_emotion_mix,
    # Tuning and review
    "hate_threshold_report": moderation_jobs.hate_threshold_report,
    "nb_model_selection": moderation_jobs.nb_model_selection,
    "annotation_queue": moderation_jobs.annotation_queue,
    "hate_explanations": moderation_jobs.hate_explanations,
    "model_report_intervals": evaluation_jobs.model_report_intervals,
    "hate_probability_calibration": evaluation_jobs.hate_probability_calibration,
    # Chat
    "drop_blank_messages": chat_jobs.drop_blank_messages,
    "cut_at_exit": chat_jobs.cut_at_exit,
    "keyword_tag": chat_jobs.keyword_tag,
    "chat_page_replies": chat_jobs.chat_page_replies,
    "chat_session_summary": chat_jobs.chat_session_summary,
    "score_messages": chat_jobs.score_messages,
    "chat_bot_replies": chat_jobs.chat_bot_replies,
    "chat_bot_replies_normalized": chat_jobs.chat_bot_replies_normalized,
    "session_emotion_summary": chat_jobs.session_emotion_summary,
    "session_emotion_trajectory": chat_jobs.session_emotion_trajectory,
    # Checks and sketches
    "corpus_profile": corpus_jobs.corpus_profile,
    "split_leakage": corpus_jobs.split_leakage,
    "near_copy_leakage": corpus_jobs.near_copy_leakage,
    "conflicting_labels": corpus_jobs.conflicting_labels,
    "label_noise_audit": corpus_jobs.label_noise_audit,
    "late_arrival_report": feed_jobs.late_arrival_report,
    "approx_distinct_terms": feed_jobs.approx_distinct_terms,
    "approx_frequent_terms": feed_jobs.approx_frequent_terms,
    "approx_text_length_quantiles": feed_jobs.approx_text_length_quantiles,
    # Streams
    "score_tweet_stream": tweet_streams.score_tweet_stream,
    "tweet_stream_dedup": tweet_streams.tweet_stream_dedup,
    "tweet_stream_hourly_hate": tweet_streams.tweet_stream_hourly_hate,
    "account_posting_sessions": tweet_streams.account_posting_sessions,
    "chat_page_live_replies": chat_streams.chat_page_live_replies,
    "chat_page_stream": chat_streams.chat_page_stream,
    "score_message_stream": chat_streams.score_message_stream,
    "chat_stream_cut_at_exit": chat_streams.chat_stream_cut_at_exit,
}
