"""How far chance in the evaluated rows could move a report's F1 values."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from shabda.operators.metrics import confusion_counts


def f1_values(counts: np.ndarray, truth: np.ndarray, found: np.ndarray, n_classes: int) -> np.ndarray:
    """One row for each row of ``counts``: the F1 of each class, their mean, their weighted mean, the accuracy.

    ``counts`` has one column for each combination of a true and a predicted class.
    """
    true_as, found_as = np.eye(n_classes)[truth], np.eye(n_classes)[found]
    support, hits = counts @ true_as, counts @ (true_as * found_as)
    f1 = 2 * hits / np.maximum(support + counts @ found_as, 1)
    total = counts.sum(axis=1)
    return np.column_stack([f1, f1.mean(axis=1), (f1 * support).sum(axis=1) / total, hits.sum(axis=1) / total])


def f1_intervals(scored: DataFrame, label_col: str, pred_col: str, by: tuple[str, ...],
                 share: float = 0.95, resamples: int = 10_000) -> DataFrame:
    """(by..., label, f1, f1_low, f1_high) for the rows of a classification report.

    The interval holds the middle ``share`` of the F1 values of resamples of a group: as many
    rows as it has, drawn with replacement. Only how often each true and predicted class meet
    matters, so the rows are counted once, and each resample draws those few counts.
    """
    cells = confusion_counts(scored, label_col, pred_col, by)

    def resample(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["label", "prediction"])
        classes = np.union1d(group["label"], group["prediction"])
        truth, found = (np.searchsorted(classes, group[c]) for c in ("label", "prediction"))
        n = group["n"].to_numpy()
        draws = np.random.default_rng(0).multinomial(n.sum(), n / n.sum(), size=resamples)
        values = f1_values(draws, truth, found, len(classes))
        tail = (1 - share) / 2
        low, high = np.quantile(values, [tail, 1 - tail], axis=0, method="inverted_cdf")
        out = pd.DataFrame({"label": [*classes, "macro avg", "weighted avg", "accuracy"],
                            "f1": f1_values(n[None, :], truth, found, len(classes))[0], "f1_low": low, "f1_high": high})
        return out.assign(**{c: group[c].iloc[0] for c in by})[[*by, *out.columns]]

    groups = ", ".join(f"{c} string" for c in by)
    return cells.groupBy(*by).applyInPandas(resample, f"{groups}, label string, f1 double, f1_low double, f1_high double")
