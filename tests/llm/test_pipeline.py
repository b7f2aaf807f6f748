"""Tests for the pipeline stages on known cases. All text, including insults, is synthetic."""

from __future__ import annotations

from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rollbook.llm.corpus import read_table, settle
from rollbook.llm.stages import cut_repeated_passages
from rollbook.llm.tokenizing import decode_ids
from tests.llm.support import (
    collect_by_id,
    apply_random_edits,
    make_df,
    random_text,
    with_conflicting_columns,
)
from tests.support.college import values

TOXIC_DOC_IDS = range(0, 200, 8)
COPY, NEAR_COPY, QUOTING, ALSO_QUOTING, NULL, EMPTY, GIANT = range(200, 207)


def write_corpus(spark, folder, documents, labels) -> str:
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    tables = {
        "documents": with_conflicting_columns(make_df(spark, documents, schema)),
        "labels": make_df(spark, labels, "doc_id long, quality int, toxic int"),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_changes_only_its_target_documents(spark, segmenter, rng, tmp_path):
    passage = random_text(rng, 55)
    texts = [
        random_text(rng, 150) + " dunderhead" * 3 * (n in TOXIC_DOC_IDS)
        for n in range(200)
    ]
    prefix = random_text(rng, 150)
    suffix = random_text(rng, 150)
    texts += [
        texts[1],
        apply_random_edits(rng, texts[2], 1),
        f"{prefix}:{passage}",
        f"{passage}!{suffix}",
    ]
    texts += [None, "", random_text(rng, 30_000)]
    documents = [
        (n, t, None, [None, "a", "b"][n % 3], len(t or "")) for n, t in enumerate(texts)
    ]
    documents += [documents[3], (None, "no id", None, None, None)]
    labels = [(n, n % 2, int(n in TOXIC_DOC_IDS)) for n in range(170)] + [
        (None, None, None)
    ]
    folder = write_corpus(spark, tmp_path, documents, labels)

    results = [read_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(settle(stage(spark, results[-1], folder)))

    raw, non_toxic, deduplicated, trimmed, mixed, encoded = results
    assert all(result.dtypes == raw.dtypes for result in results[:-1])
    expected = {n: text for n, text in enumerate(texts) if n not in TOXIC_DOC_IDS}
    assert dict(values(non_toxic, "doc_id", "text")) == expected | {None: "no id"}
    del expected[COPY], expected[NEAR_COPY]
    assert collect_by_id(deduplicated, "text") == expected
    expected |= {QUOTING: f"{prefix}:", ALSO_QUOTING: f"!{suffix}"}
    assert collect_by_id(trimmed, "text", "n_chars") == {
        n: (t, len(t or "")) for n, t in expected.items()
    }
    sampled = values(mixed, "doc_id", "text")
    assert set(sampled) < set(expected.items()) and len(sampled) > len(set(sampled))
    word_counts = {
        s: sum(len((t or "").split()) for n, t in sampled if n % 3 == s) for s in (0, 1)
    }
    assert word_counts[0] == pytest.approx(3 * word_counts[1], rel=0.15)
    assert values(encoded.select("doc_id", decode_ids("ids", segmenter))) == sampled


def test_removes_repeated_fifty_word_passages_regardless_of_byte_length(
    spark, rng, tmp_path
):
    def make_passage(n_words: int, word_len: int) -> str:
        return " ".join(
            "".join(rng.choices(ascii_lowercase, k=word_len)) for _ in range(n_words)
        )

    duplicated = [
        make_passage(51, 3),
        make_passage(50, 1),
        make_passage(70, 2).replace(" ", "\né", 5),
        make_passage(30, 9),
    ]
    remaining = {
        **dict.fromkeys(duplicated, ""),
        (too_short := make_passage(49, 3)): too_short,
    }
    cases = [
        (f"A{n} {text}\tB{n}", f"A{n} {remaining[text]}\tB{n}")
        for n, text in enumerate(remaining)
    ]
    cases += [
        (f"{text}\nC{n}", f"{remaining[text]}\nC{n}")
        for n, text in enumerate(remaining)
    ]
    unique = make_passage(80, 2)
    cases += [(text, text) for text in (unique, unique[:120], unique[120:], None, "")]
    cases += [("so" + " of" * 51, "so ")]
    texts, expected = zip(*cases)

    result = cut_repeated_passages(
        spark, make_df(spark, enumerate(texts)).coalesce(1), str(tmp_path)
    )

    assert collect_by_id(result, "text") == dict(enumerate(expected))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
