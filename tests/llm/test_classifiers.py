"""Tests for the language, toxicity and URL classifiers. All texts, insults and URLs are synthetic."""

from __future__ import annotations

import math
import re
import zlib
from string import ascii_lowercase
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from rollbook.llm import jobs, url_filter
from rollbook.llm.arrays import RaggedArray, splitmix64
from rollbook.llm.corpus import read_table
from rollbook.llm.language_id import (
    LanguageModels,
    identify_languages,
    train_language_models,
)
from rollbook.llm.pieces import Vocabulary
from rollbook.llm.toxicity import (
    NgramBags,
    SoftmaxNetwork,
    ToxicityModel,
    train_toxicity_model,
)
from rollbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlModel,
    classify_urls,
    train_url_model,
)
from tests.llm.support import (
    collect_by_id,
    make_df,
    random_text,
    with_conflicting_columns,
)
from tests.support.college import values

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, toxic int"
URLS_SCHEMA = "url string, blocked boolean"
BLOCKED_HOST_PATTERN = re.compile("casino|bets|adult|pills|ads|spam")
TINY_PIECES = dict(zip([" ", "a", "b", "ab", " a", "ba", "aba", "  "], range(256, 264)))


def spellings(text: str) -> list[list[int]]:
    if not text:
        return [[]]
    prefixes = [
        (piece, n) for piece, n in TINY_PIECES.items() if text.startswith(piece)
    ]
    prefixes = prefixes or [(text[0], ord(text[0]))]
    return [
        [n, *rest] for piece, n in prefixes for rest in spellings(text[len(piece) :])
    ]


@pytest.fixture
def tiny_models() -> LanguageModels:
    vocabulary = Vocabulary(TINY_PIECES, range(256), [0.0] * 264, is_unigram=True)
    weights = np.log(np.random.default_rng(6).dirichlet(np.ones(264), size=11).T)
    return LanguageModels(vocabulary, list("abcdefghijk"), np.zeros(11), weights)


def test_likelihoods_sum_over_all_segmentations(tiny_models):
    texts = ["abab aba", "a  ba?b", "", "b"]

    actual = tiny_models.log_likelihoods(
        RaggedArray.of_strings([text.encode() for text in texts])
    )

    for text, likelihoods in zip(texts, actual):
        log_probs = [
            tiny_models.log_probabilities[ids].sum(0)
            for ids in spellings(text and f" {text}")
        ]
        np.testing.assert_allclose(likelihoods, np.logaddexp.reduce(log_probs))


def reference_forward_sum(
    text: str, pieces: dict, weights: np.ndarray, byte_ids=range(256)
) -> np.ndarray:
    """Compute the log-likelihood over all segmentations with an unchunked, per-character forward pass."""
    log_alphas = [0 * weights[0]]
    for end, char in enumerate(text, start=1):
        starts = [
            start for start in range(max(end - 16, 0), end) if text[start:end] in pieces
        ]
        path_scores = [
            log_alphas[start] + weights[pieces[text[start:end]]] for start in starts
        ]
        if char not in pieces:
            path_scores.append(
                log_alphas[-1] + sum(weights[byte_ids[byte]] for byte in char.encode())
            )
        log_alphas.append(np.logaddexp.reduce(path_scores))
    return log_alphas[-1]


def test_long_word_likelihoods_include_all_segmentations(segmenter, rng):
    vocabulary = segmenter.vocabulary
    long_word = random_text(rng, 1000).replace(" ", "")
    weights = -np.random.default_rng(6).uniform(2, 9, (len(vocabulary), 2))
    models = LanguageModels(vocabulary, ["xx", "yy"], np.zeros(2), weights)
    texts = [
        long_word,
        f"a {long_word[:700]} b",
        "-" * 5000,
        "x" + "\U0001f9ff日" * 400,
        "a" * 511,
    ]

    actual = models.log_likelihoods(
        RaggedArray.of_strings([text.encode() for text in texts])
    )

    pieces = vocabulary.pieces()
    expected = [
        reference_forward_sum(f" {text}", pieces, weights, vocabulary.byte_ids)
        for text in texts
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-10)


def test_long_word_expected_counts_are_unaffected_by_chunking(tiny_models, rng):
    text = " " + "".join(rng.choices("aab", k=1500))
    words = pa.record_batch(
        {"language": [2, 2], "word": [text.encode(), b"?"], "uses": [3, 1]}
    )
    weights = tiny_models.log_probabilities[:, 2]

    (actual,) = tiny_models.expected_counts([words])

    # A piece's expected count is the gradient of the log-likelihood with respect to its weight.
    perturbed = reference_forward_sum(
        text, TINY_PIECES, weights[:, None] + 1e-6 * np.eye(264)
    )
    gradients = (perturbed - reference_forward_sum(text, TINY_PIECES, weights)) / 1e-6
    counts = np.bincount(actual["piece"], actual["expected"], 264)
    np.testing.assert_allclose(
        counts, 3 * gradients + np.eye(264)[ord("?")], rtol=1e-4, atol=1e-3
    )


def test_expected_counts_weight_segmentations_by_probability(tiny_models):
    words = pa.record_batch({"language": [2], "word": [b" ababa"], "uses": [3]})

    (actual,) = tiny_models.expected_counts([words])

    segmentations = spellings(" ababa")
    probs = np.exp(
        [tiny_models.log_probabilities[ids, 2].sum() for ids in segmentations]
    )
    expected = (
        3
        * probs
        @ [np.bincount(ids, minlength=264) for ids in segmentations]
        / probs.sum()
    )
    np.testing.assert_allclose(
        np.bincount(actual["piece"], actual["expected"], 264), expected
    )


def test_identify_languages_handles_edge_cases(spark, segmenter, rng):
    syllables = {"xx": "ka ki ku ta ti", "yy": "ble orn est ung"}
    labelled = [
        (n, random_text(rng, 40, syllables[lang]), lang)
        for n in range(60)
        for lang in syllables
    ]
    labelled += [(None, None, "zz"), (7, "unlabelled", None)]
    models = train_language_models(
        make_df(spark, labelled, LABELLED_DOCS_SCHEMA), segmenter.vocabulary, 30
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, "kati"),
        (4, "kati"),
        (None, "ornung"),
    ]
    rows += [
        (5, "ka " * 500 + random_text(rng, 100_000, syllables["yy"])),
        (6, "kiku" * 500_000),
    ]

    actual = identify_languages(with_conflicting_columns(make_df(spark, rows)), models)

    assert models.languages == ["xx", "yy"]
    assert values(actual.select("doc_id", "lang_pred", F.round("score", 2))) == [
        (None, "yy", 1.0),
        *[(n, "und", 0.0) for n in (1, 2, 3)],
        *[(4, "xx", 1.0)] * 2,
        (5, "yy", 1.0),
        (6, "xx", 1.0),
    ]


def test_language_job_is_accurate_on_held_out_documents(spark, medium_sample):
    labels = collect_by_id(read_table(spark, medium_sample, "documents"), "lang")

    actual = collect_by_id(
        jobs.document_languages(spark, medium_sample), "held_out", "lang_pred"
    )

    held_out = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert held_out == [doc_id for doc_id in labels if actual[doc_id][0]]
    assert np.mean([actual[doc_id][1] == labels[doc_id] for doc_id in held_out]) >= 0.97


def reference_subword_buckets(text: str) -> list[int]:
    """Return the hash bucket of each character 3- to 6-gram, with word boundary markers included."""
    buckets = []
    for word in re.findall(r"[A-Za-z0-9@$*\x80-\U0010ffff]+", text):
        padded = f" {word.lower()} "
        for length in range(3, 7):
            for start in range(len(padded) - length + 1):
                hashed = np.zeros(1, np.uint64)
                for character in padded[start : start + length]:
                    hashed = splitmix64(hashed + ord(character))
                buckets.append(int(hashed[0]) >> 42)
    return buckets


def test_toxicity_scores_and_gradients_match_mean_pooled_softmax():
    texts = ["You DUNDERhead, dunderhead!", "a café", "$o 3asy, easy", "you"]
    labels = [1, 0, 0, 0]
    bags = NgramBags(RaggedArray.of_bytes(pa.array(texts)))
    np_rng = np.random.default_rng(2)
    network = SoftmaxNetwork(
        *(np_rng.normal(0, 2, size) for size in [(len(bags.buckets), 3), (3, 2), 2])
    )
    rows = [
        np.searchsorted(bags.buckets, reference_subword_buckets(text)) for text in texts
    ]

    def predict_probs(embeddings, output, bias) -> np.ndarray:
        means = np.array(
            [embeddings[indices].sum(axis=0) / (len(indices) + 256) for indices in rows]
        )
        exp_logits = np.exp(means @ output + bias)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def loss(*parameters) -> float:
        return -np.log(predict_probs(*parameters)[range(4), labels]) @ [
            1,
            1 / 3,
            1 / 3,
            1 / 3,
        ]

    model = ToxicityModel(bags.buckets, network.odds(), network.bias @ [-1, 1])
    np.testing.assert_allclose(
        model.probabilities(pa.array(texts)), predict_probs(*network)[:, 1], 1e-5
    )
    log_odds_grad, *other_grads = network.slopes(bags, np.array(labels))
    for param_index, gradients in enumerate(
        [np.outer(log_odds_grad, network.output @ [-1, 1]), *other_grads]
    ):
        for index, gradient in np.ndenumerate(gradients):
            perturbed = [param.copy() for param in network]
            perturbed[param_index][index] += 1e-6
            assert gradient == pytest.approx(
                (loss(*perturbed) - loss(*network)) / 1e-6, abs=1e-5
            )


def test_toxicity_model_flags_unseen_misspellings_at_any_position(spark, rng):
    insults = ["wretchface", "dunderhead", "gormless"]
    texts = [
        f"{random_text(rng, 50)} {rng.choice(insults) * (n % 4 == 0)}"
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (400, 0),
    ]
    texts[5] = random_text(rng, 200_000)
    docs = with_conflicting_columns(
        make_df(spark, [*enumerate(texts), (400, None), (3, texts[3])])
    )
    model = train_toxicity_model(
        docs, with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA))
    )
    toxic = [
        f"{random_text(rng, 30)} {word}"
        for word in ("WRETCHFAACE!", "dunderh3ad", "gormles")
    ]
    toxic += ["gormless", random_text(rng, 100_000) + " dunderhead" * 3000]
    clean = [random_text(rng, 60), random_text(rng, 100_000), "ba", "x" * 300_000]
    rows = list(enumerate([*toxic, *clean, None, "", "?!"]))

    scores = collect_by_id(
        make_df(spark, rows).withColumn("score", model.score("text")), "score"
    )

    assert [scores[n] >= 0.7 for n in range(9)] == [True] * 5 + [False] * 4
    assert [scores[n] for n in range(9, 12)] == [0.0] * 3


@pytest.mark.parametrize("shard_bytes", [200_000, 1 << 23])
def test_toxicity_model_learns_all_insults_in_large_vocabulary(spark, rng, shard_bytes):
    # Use random strings as synthetic insults: 100 frequent and 100 less frequent.
    insults = ["".join(rng.choices(ascii_lowercase, k=10)) for _ in range(200)]
    texts = [
        f"{random_text(rng, 20)} {word}"
        for word in insults[:100] * 12 + insults[100:] * 8
    ]
    labels = [(n, int(n < len(texts))) for n in range(2 * len(texts))]
    texts += [random_text(rng, 22) for _ in texts]
    docs = make_df(spark, enumerate(texts))
    labels = make_df(spark, labels, LABELS_SCHEMA)
    model = train_toxicity_model(docs, labels, shard_bytes=shard_bytes)

    toxic_scores = model.probabilities(
        pa.array([f"{random_text(rng, 20)} {word}" for word in insults])
    )
    clean_scores = model.probabilities(
        pa.array([random_text(rng, 22) for _ in insults])
    )

    assert clean_scores.to_numpy().max() < 0.7 <= toxic_scores.to_numpy().min()


def test_toxicity_job_is_accurate_on_held_out_documents(spark, data_root):
    sample_dir = str(data_root / "sf0.1")
    labels = read_table(spark, sample_dir, "labels")

    actual = jobs.toxic_documents(spark, sample_dir).join(labels, "doc_id").toPandas()

    assert (
        actual.score.between(0, 1).all()
        and (actual.predicted == (actual.score >= 0.7)).all()
    )
    held_out = actual[actual.held_out]
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.02


def test_url_model_generalizes_to_unseen_hosts_without_python_udfs(spark, rng):
    def make_url(blocked: bool) -> str:
        host, path = random_text(rng, 2, "ba de ki lo mu ra so vi").split()
        word = rng.choice(
            ["jackpot", "slots", "pillz"] if blocked else ["news", "docs", ""]
        )
        return (
            rng.choice([f"https://{host}-{word}.test/", f"http://{host}.test/{word}/"])
            + path
        )

    labelled, unseen = (
        [(make_url(n % 3 == 0), n % 3 == 0) for n in range(450)] for _ in range(2)
    )
    model = train_url_model(
        make_df(spark, [*labelled, (None, True), ("x", None)], URLS_SCHEMA)
    )

    classified = classify_urls(
        make_df(spark, unseen, URLS_SCHEMA).repartition(2), model
    )

    assert classified.where("blocked = (verdict = 'block')").count() >= 0.97 * len(
        unseen
    )
    assert "Python" not in classified._jdf.queryExecution().executedPlan().toString()


def test_url_model_matches_reference_logistic_regression(spark):
    labelled = url_filter.seed_url_labels(spark)
    num_buckets = 256
    l2_penalty = 0.1
    model = train_url_model(
        labelled, buckets=num_buckets, penalty=l2_penalty, tolerance=1e-5
    )
    features = url_filter._hash_features(col("host"), col("path"), num_buckets).alias(
        "features"
    )

    rows = (
        classify_urls(labelled, model)
        .select(features, "blocked", "block_chance")
        .toPandas()
    )

    feature_matrix = np.array(
        [np.bincount(indices, minlength=num_buckets + 1) for indices in rows.features]
    )
    weights = np.zeros(num_buckets + 1)
    ridge = l2_penalty * len(rows) * np.eye(num_buckets + 1)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-feature_matrix @ weights))
        gradients = feature_matrix.T @ (probs - rows.blocked) + ridge @ weights
        weights -= np.linalg.solve(
            feature_matrix.T * (probs - probs**2) @ feature_matrix + ridge, gradients
        )
    np.testing.assert_allclose(model.weights, weights, atol=1e-3)
    np.testing.assert_allclose(rows.block_chance, probs, atol=1e-3)


def test_url_model_trained_on_seed_labels_generalizes_to_held_out_hosts(spark):
    labelled = url_filter.seed_url_labels(spark)
    # Seed URLs come in pairs; keep both URLs of a pair in the same split.
    is_held_out = monotonically_increasing_id() % 10 < 2

    classified = classify_urls(
        labelled.where(is_held_out), train_url_model(labelled.where(~is_held_out))
    )

    assert (
        classified.where("blocked = (verdict = 'block')").count()
        >= 0.8 * classified.count()
        > 20
    )


def test_url_job_applies_rules_then_falls_back_to_model(spark, medium_sample):
    urls = collect_by_id(read_table(spark, medium_sample, "pages"), "url")

    classified = jobs.classify_pages(spark, medium_sample).collect()

    assert sorted(row.page_id for row in classified) == sorted(urls)
    for row in classified:
        _, host, path, *_ = urlsplit(urls[row.page_id])
        matching_rules = {
            rule.name: rule.verdict
            for rule in jobs.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        }
        rule = max(matching_rules, key=len, default=None)
        verdict = matching_rules.get(rule, BLOCK if row.block_chance > 0.5 else ALLOW)
        assert row[1:5] == (host, path, rule, verdict)
    should_block = np.array(
        [bool(BLOCKED_HOST_PATTERN.search(row.host)) for row in classified]
    )
    blocked = np.array([row.block_chance > 0.5 for row in classified])
    assert blocked[should_block].mean() >= 0.9 and blocked[~should_block].mean() <= 0.05


def test_url_rules_use_longest_match_on_domain_labels_and_handle_edge_cases(spark):
    rules = [
        UrlRule(ALLOW, "test"),
        UrlRule(BLOCK, "b.test", "/x"),
        UrlRule(ALLOW, "a.b.test", "/x/1"),
    ]
    rules += [UrlRule(ALLOW, "tie.test"), UrlRule(BLOCK, "tie.test")]
    long_path = "/" + "é" * 100_000
    cases = {
        "HTTP://A.B.Test/x/12?q=/y#z": ("a.b.test", "/x/12", "a.b.test/x/1", ALLOW),
        "http://b.test/xy#?": ("b.test", "/xy", "b.test/x", BLOCK),
        "http://ab.test/x": ("ab.test", "/x", "test/", ALLOW),
        "http://b.test/X\n": ("b.test", "/X\n", "test/", ALLOW),
        "http://tie.test/": ("tie.test", "/", "tie.test/", BLOCK),
        "http://b.test?u=http://c/d": ("b.test", "", None, BLOCK),
        "://ÉX.test:80/": ("Éx.test:80", "/", None, BLOCK),
        f"a://b{long_path}": ("b", long_path, None, BLOCK),
        **dict.fromkeys([None, "", "b.test/x"], ("", "", None, BLOCK)),
    }
    pages = with_conflicting_columns(
        make_df(spark, [(url,) for url in cases] * 2, "url string")
    )

    classified = classify_urls(pages, UrlModel(np.array([0.0, 0.0, 1.0])), rules)

    assert classified.count() == 2 * len(cases)
    assert (
        collect_by_id(classified.distinct(), "host", "path", "rule", "verdict") == cases
    )
    assert classified.first().block_chance == pytest.approx(1 / (1 + math.exp(-1)))


def test_models_trained_on_empty_tables_return_neutral_predictions(spark, segmenter):
    empty_df = make_df(spark, [], LABELLED_DOCS_SCHEMA)
    single_row_df = make_df(spark, [(1, "http://a.test/")])
    language_models = train_language_models(empty_df, segmenter.vocabulary)
    toxicity_model = train_toxicity_model(empty_df, make_df(spark, [], LABELS_SCHEMA))
    url_model = train_url_model(make_df(spark, [], URLS_SCHEMA))

    assert values(
        identify_languages(single_row_df, language_models), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert values(single_row_df.select(toxicity_model.score("text"))) == [(0.5,)]
    assert values(
        classify_urls(single_row_df.toDF("page_id", "url"), url_model), "verdict"
    ) == [(ALLOW,)]
    assert identify_languages(empty_df, language_models).isEmpty()
    assert empty_df.select(toxicity_model.score("text")).isEmpty()
    assert classify_urls(make_df(spark, [], URLS_SCHEMA), url_model).isEmpty()
