"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

Every stage takes a SparkSession, the previous stage's output, and the data directory containing ``labels`` and
``benchmark``. All stages but the last return a subset of their input rows with the schema and values unchanged.
Texts are read in full, null text is treated as empty, null ids sort last, deduplication keeps one copy of
identical rows, and empty input produces no sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from spinlake.llm import recipe
from spinlake.llm.contamination import drop_contaminated
from spinlake.llm.exact_copies import drop_exact_duplicates
from spinlake.llm.near_copies import drop_near_duplicates
from spinlake.llm.packing import pack
from spinlake.llm.toxicity import drop_toxic
from spinlake.session import build_session
from spinlake.workspace import keeps_only_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it classifies as toxic."""
    return drop_toxic(
        docs,
        recipe.fit_toxicity_model(docs, recipe.read_table(spark, sf_dir, "labels")),
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the first."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates that share at least 80% of their five-word shingles, keeping the first of each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, recipe.read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ids and position in a sequence."""
    return pack(recipe.tokenize_documents(docs), recipe.SEQUENCE_LENGTH)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Each writes Parquet to the shared directory for the next."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "data",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data).write.parquet(options.output)
