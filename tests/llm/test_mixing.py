"""Tests for source mixing against hand-computed budgets and a sort-based reference."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from rollbook.llm import jobs
from rollbook.llm.corpus import uniform
from rollbook.llm.mixing import (
    apply_mix,
    round_robin_weights,
    weights_by_source,
    plan_mix,
)
from tests.llm.support import collect_by_id, make_df, with_conflicting_columns
from tests.support.college import values

SOURCE_DOCUMENT_SCHEMA = "doc_id long, source string, text string"
QUALITY_SCHEMA = "doc_id long, quality double"


def test_excess_budget_of_capped_sources_is_redistributed_by_weight(spark):
    sizes = {"B": 500, "a": 10, "b": 140, "é": 350, None: 0}
    rows = [(n, source, "w\t" * size) for n, (source, size) in enumerate(sizes.items())]
    rows += [(9, None, None), rows[0], (None, "B", "no id")]

    plan = plan_mix(
        with_conflicting_columns(make_df(spark, rows, SOURCE_DOCUMENT_SCHEMA)),
        round_robin_weights([1, 2, 3]),
    )

    # The null source and "a" hit their caps first. Redistributing their excess pushes "b" over
    # its cap, and the two remaining, equally weighted sources split the rest.
    assert values(plan, "doc_id", "size", "source_size", "target", "taken") == [
        (0, 500, 500, 275.0, 500),
        (1, 10, 10, 30.0, 30),
        (2, 140, 140, 420.0, 420),
        (3, 350, 350, 275.0, 350),
        (4, 0, 0, 0.0, 0),
        (9, 0, 0, 0.0, 0),
    ]


def test_remainder_after_full_epochs_is_selected_in_sampling_key_order(spark, rng):
    rows = [
        (n, "hot" if n % 4 else None, "w " * rng.randint(1, 40)) for n in range(2000)
    ]
    rows += [(2000, "unnamed", "w " * 100_000)]
    weights = {n: rng.choice([0.2, 5.0]) for n in range(1500)} | {
        1: 0.0,
        2: math.nan,
        3: None,
    }
    docs = with_conflicting_columns(make_df(spark, rows, SOURCE_DOCUMENT_SCHEMA))
    draws = collect_by_id(
        docs.select("doc_id", uniform("doc_id", 0).alias("draw")), "draw"
    )
    quality = make_df(spark, weights.items(), QUALITY_SCHEMA)

    plan = plan_mix(
        docs.repartition(5), weights_by_source({"hot": 1, None: 2}), quality, share=0.3
    )

    def sampling_key(doc_id: int) -> float:
        weight = 1.0 if weights.get(doc_id) is None else weights[doc_id]
        return -math.log(draws[doc_id]) / weight if weight > 0 else math.inf

    actual = collect_by_id(plan, "source", "size", "target", "copies")
    for source in ("hot", None, "unnamed"):
        ids = sorted(
            (doc_id for doc_id in actual if actual[doc_id][0] == source),
            key=sampling_key,
        )
        epochs, remaining = divmod(
            actual[ids[0]][2], sum(actual[doc_id][1] for doc_id in ids)
        )
        for doc_id in ids:
            _, size, _, copies = actual[doc_id]
            assert copies == epochs + (size / 2 < remaining)
            remaining -= size
    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    copies = Counter(doc_id for (doc_id,) in values(mixed, "doc_id"))
    assert copies == Counter({doc_id: row[3] for doc_id, row in actual.items()})
    high_quality, low_quality = (
        sum(copies[n] for n in weights if n % 4 and weights[n] == w) for w in (5.0, 0.2)
    )
    assert high_quality > 5 * low_quality


def test_source_mix_job_approximates_targets_without_python_udfs(spark, medium_sample):
    plan = jobs.source_mix(spark, medium_sample)

    plan_pdf = plan.toPandas()
    sources = plan_pdf.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(plan_pdf["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()
    assert (plan_pdf.taken <= 3 * plan_pdf["size"]).all()
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(
        make_df(spark, [], SOURCE_DOCUMENT_SCHEMA), round_robin_weights([1])
    ).isEmpty()
