"""Pipeline stages that turn raw documents into training tokens.

Each stage takes a session, the previous stage's output and the corpus folder. All but the last
return documents with every input column preserved, regardless of name. Empty input returns no rows.
Very long texts are neither truncated nor treated specially by any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.corpus import deduplicate_by_key, read_table
from rollbook.llm.jaccard import jaccard_groups
from rollbook.llm.jobs import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    document_quality_weights,
)
from rollbook.llm.mixing import apply_mix, round_robin_weights, plan_mix
from rollbook.llm.repeats import cut_repeats
from rollbook.llm.segmenter import load_segmenter
from rollbook.llm.tokenizing import encode_documents, count_pieces
from rollbook.llm.toxicity import train_toxicity_model

# A repeated passage counts as duplicate text once it reaches either threshold.
PASSAGE_WORDS = 50
PASSAGE_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the folder's labelled documents.

    Null and empty texts are kept. Each row is scored independently, with or without an id.
    """
    training_docs, labels = (
        read_table(spark, folder, table) for table in ("documents", "labels")
    )
    return docs.filter(
        train_toxicity_model(training_docs, labels).score("text") < TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the lowest id in each cluster linked at Jaccard similarity 0.8 on five-word shingles.

    Texts without words are all kept. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    docs = deduplicate_by_key(docs, "doc_id")
    retained_ids = (
        jaccard_groups(docs, words=5, threshold=0.8).filter("kept").select("doc_id")
    )
    return docs.alias("docs").join(retained_ids, "doc_id", "left_semi").select("docs.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove every repeated passage, recompute ``n_chars``, and drop documents that become empty.

    Texts that were already null or empty are kept. Rows with a null id are dropped, and the rest
    are deduplicated by id.
    """
    return cut_repeats(docs, PASSAGE_BYTES, recount="n_chars", words=PASSAGE_WORDS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Downsample and upsample whole documents to match the target source weights.

    Rows with a null id are dropped, and the rest are deduplicated by id before sampling. Upsampled
    copies keep their id. Null and empty texts have zero weight, and ties on the sampling key are
    broken by the lower id.
    """
    docs = deduplicate_by_key(docs, "doc_id")
    plan = plan_mix(
        docs,
        round_robin_weights(SOURCE_WEIGHTS),
        document_quality_weights(spark, folder),
    )
    return apply_mix(docs, plan)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize every row and return ``doc_id``, ``source``, ``ids`` and ``n_pieces``.

    A null text yields null ``ids``. Duplicate rows and rows with a null id are encoded as usual.
    """
    encoded = encode_documents(
        docs.select("doc_id", "source", "text"), load_segmenter()
    )
    return encoded.withColumn("n_pieces", count_pieces("ids"))
