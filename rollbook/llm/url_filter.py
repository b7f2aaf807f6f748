"""Classify URLs with explicit rules, falling back to logistic regression when no rule matches.

The features are hashed character n-grams of the host and path. Parsing, features, gradients and
scores are all column expressions, so classification is one pass with no shuffle or Python worker.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from importlib import resources
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    explode,
    from_csv,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    pmod,
    regexp_extract,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from rollbook.llm.corpus import bind_once, settle

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_GRAM_LENGTHS = (3, 4, 5)
_MAX_EVALUATIONS = 500


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per hash bucket, followed by the intercept."""

    weights: np.ndarray

    def logit(self, features: Column) -> Column:
        # The JSON is parsed once at planning time; an array literal would need a call per weight.
        weights = from_json(lit(json.dumps(self.weights.tolist())), "array<double>")
        return aggregate(
            features, lit(0.0), lambda acc, index: acc + get(weights, index)
        )

    def block_chance(self, host: Column, path: Column) -> Column:
        return 1 / (
            1 + exp(-self.logit(_hash_features(host, path, len(self.weights) - 1)))
        )


def seed_url_labels(spark: SparkSession) -> DataFrame:
    """Return a small training set of ``url`` and ``blocked`` to use until better labels exist.

    The URLs are synthetic and hand-labelled. Gambling, adult, pill, advertising and spam pages are
    blocked, some by host and some by path. Each is followed by a similar benign URL, so the model
    does not learn to block on unrelated parts of the URL.
    """
    _, *lines = (
        (resources.files(__package__) / "labelled_urls.csv").read_text().splitlines()
    )
    lines_df = spark.range(1, numPartitions=1).select(explode(lit(lines)).alias("line"))
    return lines_df.select(
        inline(array(from_csv("line", "url string, blocked boolean")))
    )


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 2000,
    buckets: int = 1 << 14,
    penalty: float = 1e-3,
    tolerance: float = 1e-3,
) -> UrlModel:
    """Train the model on a DataFrame of ``url`` and boolean ``blocked``.

    Up to ``max_examples`` distinct URLs per class are sampled by hash; rows with nulls are dropped.
    Mean log loss with an L2 ``penalty`` is minimised until no gradient component exceeds
    ``tolerance`` in magnitude. With no examples every probability is 0.5; with only one class,
    predictions are biased towards that class.
    """
    labelled_urls = (
        labelled_urls.select("url", col("blocked").cast("boolean")).dropna().distinct()
    )
    blocked, allowed = (
        labelled_urls.filter(class_filter)
        .orderBy(xxhash64("url"), "url")
        .limit(max_examples)
        for class_filter in ("blocked", "NOT blocked")
    )
    features = _hash_features(col("host"), col("path"), buckets).alias("features")
    sign = when(col("blocked"), 1.0).otherwise(-1.0).alias("sign")
    # The sample size is bounded, so use one partition to compute gradients without a shuffle.
    examples = settle(
        _with_host_and_path(blocked.union(allowed)).select(features, sign)
    ).coalesce(1)
    num_examples = max(examples.count(), 1)

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logit = UrlModel(weights).logit(col("features"))
        margin = col("margin")
        feature_totals = (
            examples.withColumn("margin", col("sign") * logit)
            .select(explode("features").alias("feature"), "sign", "margin")
            .groupBy("feature")
            .agg(
                F.sum(-col("sign") / (1 + exp(margin))),
                F.sum(log1p(exp(-F.abs(margin))) - least(margin, lit(0.0))),
            )
        )
        loss = penalty / 2 * weights @ weights
        gradient = penalty * weights
        for feature, gradient_sum, loss_sum in feature_totals.collect():
            gradient[feature] += gradient_sum / num_examples
            if feature == buckets:
                loss += loss_sum / num_examples
        return loss, gradient

    return UrlModel(
        _minimize_lbfgs(compute_loss_and_gradient, np.zeros(buckets + 1), tolerance)
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Iterable[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_chance`` and ``verdict`` to rows with a ``url``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``.
    If the URL is null, empty or has no ``://``, both are empty and the model scores them as such.
    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a URL
    is blocked when its predicted probability exceeds ``threshold``. Each row is classified
    independently, with no length limit or deduplication. Other columns are preserved unless they
    share a name with an added column. Empty input returns no rows.
    """
    host, path = col("host"), col("path")
    rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    rule_names = [when(rule.fits(host, path), rule.name) for rule in rules]
    rule_verdicts = [when(col("rule") == rule.name, rule.verdict) for rule in rules]
    model_verdict = when(col("block_chance") > threshold, BLOCK).otherwise(ALLOW)
    return (
        _with_host_and_path(pages)
        .withColumn("rule", coalesce(*rule_names, lit(None).cast("string")))
        .withColumn("block_chance", model.block_chance(host, path))
        .withColumn("verdict", coalesce(*rule_verdicts, model_verdict))
    )


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    return pages.withColumns(
        {"host": host, "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)}
    )


def _hash_features(host: Column, path: Column, buckets: int) -> Column:
    """Return the distinct n-gram bucket indices plus the intercept index, which is always present.

    Host and path share one hash space, so weights learned from one also apply to the other.
    """

    def extract_features(text: Column) -> Column:
        def hash_ngrams(characters: Column, length: int) -> Column:
            starts = sequence(lit(1), greatest(size(characters) - length + 1, lit(1)))
            return transform(
                starts,
                lambda start: pmod(F.hash(F.slice(characters, start, length)), buckets),
            )

        def hash_all_ngrams(characters: Column) -> Column:
            return concat(
                *(hash_ngrams(characters, length) for length in _GRAM_LENGTHS)
            )

        # Split once to stay linear in URL length; substring would rescan from the start each time.
        characters = split(concat(lit("^"), text, lit("$")), "")
        return bind_once(characters, hash_all_ngrams)

    return array_distinct(
        concat(extract_features(host), extract_features(path), lit([buckets]))
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise a strictly convex function by L-BFGS with backtracking; raise on non-convergence."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    step = -gradient / max(1.0, float(np.linalg.norm(gradient)))
    for _ in range(_MAX_EVALUATIONS):
        if np.abs(gradient).max() <= tolerance:
            return params
        new_loss, new_gradient = objective(params + step)
        if new_loss > loss + 1e-4 * gradient @ step:
            step = step / 2
            continue
        history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient

        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        param_delta, grad_delta = history[-1]
        step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step = (
                step
                + (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
            )
    raise ArithmeticError(
        f"the URL model did not converge in {_MAX_EVALUATIONS} evaluations"
    )
