"""Convert raw documents to training tokens: filter, deduplicate, mix and encode."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from rollbook import build_session
from rollbook.llm import stages
from rollbook.llm.corpus import read_table, settle
from rollbook.sources.scratch import release

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("jaccard_join", stages.drop_near_duplicates),
    ("suffix_array_dedup", stages.cut_repeated_passages),
    ("source_mix", stages.mix_sources),
    ("sentencepiece", stages.encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_output = settle(stage(spark, docs, sf_dir))
        release(docs)
        docs = stage_output
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
