"""Jobs that run each operator on a full table in a corpus folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
    when,
)

from rollbook.llm.corpus import in_fold, deduplicate_by_key, read_table, settle
from rollbook.llm.embedding_dedup import embedding_duplicates
from rollbook.llm.jaccard import jaccard_groups
from rollbook.llm.language_id import identify_languages, train_language_models
from rollbook.llm.lm_scoring import score_texts, train_text_model
from rollbook.llm.mixing import round_robin_weights, plan_mix
from rollbook.llm.nearest import nearest_neighbors
from rollbook.llm.pieces import Vocabulary
from rollbook.llm.repeats import remove_repeats
from rollbook.llm.segmenter import load_segmenter
from rollbook.llm.substrings import drop_later_repeats
from rollbook.llm.tokenizing import encode_documents, count_pieces
from rollbook.llm.toxicity import train_toxicity_model
from rollbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    seed_url_labels,
    train_url_model,
)
from rollbook.llm.word_counts import count_words, unigram_scores

SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.7
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# Matches any run of ASCII whitespace except a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings within each label at cosine similarity 0.98, keeping the first per group."""
    return embedding_duplicates(read_table(spark, folder, "embeddings"), threshold=0.98)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 embeddings by inner product, using every twentieth id as a query."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbors(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 400-byte substrings from each document and hash the remaining bytes.

    In the output ``text``, partially removed characters are replaced with U+FFFD.
    """
    return remove_repeats(read_table(spark, folder, "documents"), length=400).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        (size("spans") > 0).alias("is_cut"),
        make_valid_utf8(col("kept").cast("string")).alias("text"),
    )


def document_languages(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", in_fold("doc_id", 4, 2)
    )
    models = train_language_models(docs.filter("NOT held_out"), Vocabulary.load(model))
    return identify_languages(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_likelihoods(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Score documents with the attention model and a unigram baseline, holding out a seventh."""
    docs = deduplicate_by_key(
        read_table(spark, folder, "documents").select("doc_id", "text"), "doc_id"
    )
    docs = docs.withColumn("held_out", in_fold("doc_id", 7, 2))
    train_docs = docs.filter("NOT held_out")
    word_counts = count_words(train_docs)
    scored = score_texts(
        docs, train_text_model(train_docs, word_counts, load_segmenter(model))
    )
    baseline = unigram_scores(docs, word_counts)
    joined = baseline.join(settle(scored.drop("text")), "doc_id")
    return joined.select(
        "doc_id", "held_out", *baseline.columns[1:], "score", "n_pieces"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a data mix the size of the corpus, assigning source weights 1, 2 and 3 round-robin."""
    docs = read_table(spark, folder, "documents")
    return plan_mix(
        docs,
        round_robin_weights(SOURCE_WEIGHTS),
        document_quality_weights(spark, folder),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_groups(
        read_table(spark, folder, "documents"), words=3, threshold=0.9
    )


def document_pieces(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Tokenize each document into piece ids and report whether they decode back to its text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_documents(docs, load_segmenter(model), verify=True)
    return encoded.select(
        "doc_id", "ids", count_pieces("ids").alias("n_pieces"), "round_trip"
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 3, 1)
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def classify_pages(
    spark: SparkSession, folder: str, labelled_urls: DataFrame | None = None
) -> DataFrame:
    """Classify each page by the longest matching URL rule, falling back to the model.

    The model is trained on ``labelled_urls`` (``url`` and ``blocked``), or the seed labels by default.
    """
    model = train_url_model(
        seed_url_labels(spark) if labelled_urls is None else labelled_urls
    )
    classified = classify_urls(read_table(spark, folder, "pages"), model, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_chance"
    )


def first_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Keep only the first occurrence of each 20-word sequence and hash the remaining words."""
    normalized_text = trim(regexp_replace("kept", _IRREGULAR_WHITESPACE_PATTERN, " "))
    return drop_later_repeats(read_table(spark, folder, "documents"), window=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        (col("n_removed") > 0).alias("is_cut"),
        col("kept").alias("text"),
    )


def document_quality_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weight high-quality documents by 2 and low-quality ones by 0.5, relative to unlabelled ones."""
    weight = when(col("quality") == 1, 2.0).when(col("quality") == 0, 0.5)
    return read_table(spark, folder, "labels").select("doc_id", weight.alias("quality"))
