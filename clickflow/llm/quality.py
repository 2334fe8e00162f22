"""A text quality score from a sparse ensemble of rules over text statistics.

Shallow trees are grown on the labelled sample, each on the errors of those before it.
Every path from a root becomes a rule, a conjunction of thresholds.  Logistic regression
with a lasso penalty keeps the few rules that matter, and these are compiled into one
Spark column expression, so scoring is a plain projection over the whole table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 20_000
TREES = 24
DEPTH = 3
LEAST_ROWS = 8  # in a leaf
PENALTY = 0.002
_SYMBOLS = "#$%&*|~^<>{}[]=_\\/@+"


def statistics(text: Column) -> dict[str, Column]:
    """Text statistics that don't depend on the language; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    n = F.greatest(F.length(text), F.lit(1))
    words, lines = F.split(text, " "), F.split(text, "\n")

    def share(without: Column) -> Column:
        return 1 - F.length(without) / n

    return {
        "log_chars": F.log1p(F.length(text).cast("double")),
        "word_length": n / F.size(words),
        "line_length": F.log1p(n / F.size(lines)),
        "capitals": share(F.regexp_replace(text, r"\p{Lu}++", "")),
        "digits": share(F.regexp_replace(text, "[0-9]++", "")),
        "symbols": share(F.translate(text, _SYMBOLS, "")),
        "exclamations": share(F.replace(text, F.lit("!"), F.lit(""))),
        "stops": share(F.translate(text, ".,;:?", "")),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
    }


@dataclass(frozen=True)
class Condition:
    feature: int
    above: bool
    threshold: float


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules over named statistics; `score` is the chance that a text is good."""

    features: tuple[str, ...]
    rules: tuple[tuple[Condition, ...], ...]
    weights: tuple[float, ...]
    bias: float

    def score(self, text: Column) -> Column:
        """The score as an expression over a text column; it computes each statistic once."""
        values = F.struct(*[v.cast("double").alias(k) for k, v in statistics(text).items()])
        return F.element_at(F.transform(F.array(values), self._of), 1)

    def _of(self, values: Column) -> Column:
        total = F.lit(self.bias)
        for rule, weight in zip(self.rules, self.weights):
            holds = F.lit(True)
            for c in rule:
                value = values[self.features[c.feature]]
                holds = holds & (value > c.threshold if c.above else value <= c.threshold)
            total = total + F.when(holds, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _grow(x: np.ndarray, cuts: list[np.ndarray], target: np.ndarray, rows: np.ndarray, path: tuple, rules: set) -> np.ndarray:
    """Fit a regression tree to `target`; add its paths to `rules`; return its prediction for `rows`."""
    if path:
        rules.add(path)
    y = target[rows]
    flat = np.full(len(rows), y.mean())
    if len(path) == DEPTH or len(rows) < 2 * LEAST_ROWS:
        return flat
    best, choice = 1e-9, None
    for f, thresholds in enumerate(cuts):
        bins = np.searchsorted(thresholds, x[rows, f], side="left")  # value > thresholds[i] for bins > i
        count = np.bincount(bins, minlength=len(thresholds) + 1).cumsum()[:-1]
        total = np.bincount(bins, weights=y, minlength=len(thresholds) + 1).cumsum()[:-1]
        rest = len(rows) - count
        fits = (count >= LEAST_ROWS) & (rest >= LEAST_ROWS)
        gain = np.where(fits, total**2 / np.maximum(count, 1) + (y.sum() - total) ** 2 / np.maximum(rest, 1), -np.inf) - y.sum() ** 2 / len(rows)
        if len(gain) and gain.max() > best:
            best, choice = gain.max(), (f, float(thresholds[gain.argmax()]))
    if choice is None:
        return flat
    f, threshold = choice
    above = x[rows, f] > threshold
    out = np.empty(len(rows))
    out[above] = _grow(x, cuts, target, rows[above], (*path, Condition(f, True, threshold)), rules)
    out[~above] = _grow(x, cuts, target, rows[~above], (*path, Condition(f, False, threshold)), rules)
    return out


def _holds(rule: tuple[Condition, ...], x: np.ndarray) -> np.ndarray:
    return np.all([(x[:, c.feature] > c.threshold) == c.above for c in rule], axis=0)


def fit_rules(x: np.ndarray, y: np.ndarray, features: list[str]) -> RuleModel:
    """Fit the rule ensemble to statistics `x` and 0/1 labels `y`.

    Without both labels the model has no rules and scores every text with their mean.
    """
    mean = float(np.clip(y.mean(), 0.001, 0.999)) if len(y) else 0.5
    bias = float(np.log(mean / (1 - mean)))
    if not len(y) or y.min() == y.max():
        return RuleModel(tuple(features), (), (), bias)
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0.01, 0.99, 50))) for f in range(x.shape[1])]
    rules: set[tuple[Condition, ...]] = set()
    margin = np.full(len(y), bias)
    for _ in range(TREES):
        error = y - 1 / (1 + np.exp(-margin))
        margin += 2.0 * _grow(x, cuts, error, np.arange(len(y)), (), rules)
    ordered = sorted(rules, key=lambda r: (len(r), [(c.feature, c.threshold, c.above) for c in r]))
    held = np.stack([_holds(r, x) for r in ordered], axis=1).astype(float)
    # Accelerated proximal gradient for the lasso.
    step = 4 / (np.linalg.norm(held, 2) ** 2 / len(y) + 1)
    weights = previous = np.zeros(len(ordered))
    for k in range(400):
        ahead = weights + k / (k + 3) * (weights - previous)
        error = 1 / (1 + np.exp(-(held @ ahead + bias))) - y
        bias -= step * error.mean()
        moved = ahead - step * (held.T @ error) / len(y)
        previous, weights = weights, np.sign(moved) * np.maximum(np.abs(moved) - step * PENALTY, 0)
    kept = np.flatnonzero(np.abs(weights) > 1e-6)
    return RuleModel(tuple(features), tuple(ordered[i] for i in kept), tuple(float(weights[i]) for i in kept), float(bias))


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    rows: int = TRAINING_ROWS,
) -> RuleModel:
    """Fit a model on at most `rows` labelled documents, chosen by a hash of their ids.

    Rows without an id, a text or a label teach nothing; repeated rows count once.  Where
    ids repeat with other texts, a hash of the whole row chooses among those rows.
    """
    chosen = (
        labels.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{label_col}`").cast("int").alias("_label"))
        .where("_id IS NOT NULL AND _label IS NOT NULL")
        .distinct()
        .orderBy(F.xxhash64("_id"), "_id", "_label")
        .limit(rows)
    )
    texts = docs.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").alias("_text")).where("_text IS NOT NULL")
    measured = texts.join(F.broadcast(chosen), "_id").select(
        "_id", "_label", *[v.cast("double").alias(k) for k, v in statistics(F.col("_text")).items()]
    )
    features = [c for c in measured.columns if c not in ("_id", "_label")]
    sample = measured.distinct().orderBy(F.xxhash64(*measured.columns), *measured.columns).limit(rows)
    data = sample.toPandas().sort_values(["_id", *features])
    return fit_rules(data[features].to_numpy(), data["_label"].to_numpy(float), features)


def score_quality(docs: DataFrame, model: RuleModel, text_col: str = "text") -> DataFrame:
    """Add `quality_score`, from 0 to 1, the higher the likelier a text is good.

    A null text scores as an empty one.  Other columns pass through, but for one named
    `quality_score`.
    """
    return docs.withColumn("quality_score", model.score(F.col(f"`{text_col}`")))
