"""Production defaults and helpers shared by the built-in queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from spinlake.llm.linear import TextScorer
from spinlake.llm.tokens import tokenize_and_split, resolve_tokenizer_path
from spinlake.llm.toxicity import train_toxicity
from spinlake.sources.dataset import Dataset

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 0
SEQUENCE_LENGTH = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(Dataset(spark, data_dir).path(name))


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set reserved for evaluation. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> TextScorer:
    """Train a toxicity model on the labels outside the holdout set."""
    return train_toxicity(docs, labels.filter(~held_out()))


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split the token ids into pieces of at most ``SEQUENCE_LENGTH``."""
    return tokenize_and_split(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
