"""Naive Bayes models for several vocabularies, fitted and applied together.

The terms of the training texts are counted once. A shorter n-gram length or a smaller cap
only takes terms away, so every vocabulary is read off the same counts, and one aggregation
sums up the weights of all models.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shabda.operators.features import FeatureSpec, Vocabulary, term_stats
from shabda.operators.labels import fit_labels, require_two_classes
from shabda.operators.naive_bayes import NaiveBayesTextModel, log_probabilities


def nested_vocabularies(docs: DataFrame, specs: Sequence[FeatureSpec], terms_col: str, n_docs: int) -> list[Vocabulary]:
    """The vocabulary of each spec; ``terms_col`` holds the n-grams of the longest length."""
    length = F.size(F.split("term", " "))
    stats = term_stats(docs, terms_col, min(s.min_df for s in specs)).persist(StorageLevel.MEMORY_AND_DISK)
    ranked = {}
    try:
        for n, min_df in {(s.ngram_max, s.min_df) for s in specs}:
            most = max(s.max_features for s in specs if (s.ngram_max, s.min_df) == (n, min_df))
            fitting = stats.filter((length <= n) & (F.col("df") >= min_df))
            ranked[n, min_df] = fitting.orderBy(F.desc("cf"), "term").limit(most).collect()
    finally:
        stats.unpersist()
    vocabularies = []
    for spec in specs:
        rows = sorted(ranked[spec.ngram_max, spec.min_df][:spec.max_features], key=lambda r: r.term)
        if not rows:
            raise ValueError("empty vocabulary: no training term passes min_df")
        vocabularies.append(Vocabulary([r.term for r in rows], [int(r.df) for r in rows], [int(r.cf) for r in rows], n_docs))
    return vocabularies


def _entries(model: int) -> Column:
    """(model, term_id, x) for every weighted term of a document."""
    return F.zip_with(f"m{model}_term_ids", f"m{model}_weights", lambda term, x: F.struct(
        F.lit(model).alias("model"), term.alias("term_id"), x.alias("x")))


def fit_candidates(train: DataFrame, text_col: str, label_col: str, specs: Sequence[FeatureSpec],
                   alpha: float = 1.0) -> list[NaiveBayesTextModel]:
    """One model for each spec. Specs may differ in n-gram length, cap and least document frequency.

    Each model equals the one ``fit_naive_bayes`` fits for its spec alone.
    """
    widest = max(specs, key=lambda s: s.ngram_max)
    if any(replace(s, ngram_max=0, max_features=0, min_df=0) != replace(widest, ngram_max=0, max_features=0, min_df=0)
           for s in specs):
        raise ValueError("candidates must share their cleaning profile and weighting")
    labels = fit_labels(train, label_col)
    require_two_classes(labels, "Naive Bayes")
    docs = train.select(labels.encode(label_col).alias("label_enc"), widest.terms(text_col).alias("terms"))
    docs = docs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counted = {r.label_enc: r["count"] for r in docs.groupBy("label_enc").count().collect()}
        class_counts = [counted.get(c, 0) for c in range(labels.size)]
        vocabularies = nested_vocabularies(docs, specs, "terms", sum(class_counts))
        weighted, entries = docs, []
        for i, vocabulary in enumerate(vocabularies):
            weighted = vocabulary.weights(weighted, "terms", widest.sublinear, prefix=f"m{i}_")
            entries.append(_entries(i))
        sums = (weighted.select("label_enc", F.explode(F.concat(*entries)).alias("e"))
                .groupBy("label_enc", "e.model", "e.term_id").agg(F.sum("e.x").alias("n_ct")).collect())
    finally:
        docs.unpersist()
    n_ct = [[[0.0] * v.size for _ in range(labels.size)] for v in vocabularies]
    for r in sums:
        n_ct[r.model][r.label_enc][r.term_id] = r.n_ct
    return [NaiveBayesTextModel(spec, vocabulary, labels, class_counts, [log_probabilities(c, alpha) for c in counts], alpha)
            for spec, vocabulary, counts in zip(specs, vocabularies, n_ct)]


def predict_with_each(models: Sequence[NaiveBayesTextModel], rows: DataFrame, text_col: str) -> DataFrame:
    """The rows once for each model, with its number ``model`` and its ``prediction``.

    A text is cleaned and cut into terms once for all models.
    """
    widest = max((m.spec for m in models), key=lambda s: s.ngram_max)
    kept = [c for c in rows.columns if c != text_col]
    out = rows.withColumn("_terms", widest.terms(text_col)).drop(text_col)
    labels = []
    for i, model in enumerate(models):
        out = model.vocabulary.weights(out, "_terms", model.spec.sublinear, prefix=f"m{i}_")
        out = out.withColumn(f"m{i}_scores", F.array(*model.scores(f"m{i}_term_ids", f"m{i}_weights")))
        out = out.drop(f"m{i}_term_ids", f"m{i}_weights")
        best = F.array_position(F.col(f"m{i}_scores"), F.array_max(f"m{i}_scores")) - 1
        labels.append(model.labels.decode(best.cast("int")))
    return out.select(*kept, F.posexplode(F.array(*labels)).alias("model", "prediction"))
