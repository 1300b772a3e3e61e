"""Queries that run each operator on a data directory with ``documents``, ``pages``, ``benchmark`` and ``labels``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from spinlake.llm import (
    contamination,
    exact_copies,
    near_copies,
    quality,
    secret_ledger,
    shards,
    toxicity,
)
from spinlake.llm.corpus import text_or_empty
from spinlake.llm.main_text import extract_main_text
from spinlake.llm.packing import pack
from spinlake.llm.recipe import (
    SEQUENCE_LENGTH,
    held_out,
    tokenize_documents,
    read_table,
    fit_toxicity_model,
)
from spinlake.llm.repeats import remove_repeated_substrings
from spinlake.workspace import new_folder


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return each document's removal counts and remaining-text digest."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(remaining) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(remaining, 256) AS kept_sha256",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts differ only in whitespace and flag the one to keep in each group."""
    marked = exact_copies.mark_exact_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return marked.withColumnRenamed("digest", "text_sha256")


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, in id order, to slots in eight shards of nearly equal byte size."""
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        shards.stored_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    assigned = shards.assign_shards(
        manifest, 8, col("size"), [col("doc_id"), col("text_crc32"), col("size")]
    )
    return assigned.selectExpr(
        *manifest.columns, "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds a benchmark item, as it is or with other numbers, names or units."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination.find_contamination(docs, benchmark)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on word bigrams."""
    docs = read_table(spark, data_dir, "documents")
    return near_copies.group_near_duplicates(
        docs, near_copies.SimilaritySettings(shingle_words=2)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(
        docs, fit_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        col("toxic").cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a weakly supervised model and flag the documents to keep."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(docs, quality.train_quality(docs))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_documents(read_table(spark, data_dir, "documents"))
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def secret_scan(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Scan each document for secrets. The scan is incremental when given the ``ledger_dir`` of an earlier run.

    The base rules report the full match, so the span of an assignment starts at the variable name.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in secret_ledger.BASE_RULES]
    rules = [
        rule._replace(whole_match=rule.kind in base_kinds)
        for rule in secret_ledger.RULES
    ]
    scanned = secret_ledger.SecretLedger(
        spark, ledger_dir or new_folder(spark, "secret-ledger"), rules
    ).scan(docs)

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )
