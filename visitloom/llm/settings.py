"""Inputs and configuration shared by the built-in queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.llm.tokenizing import Encoder, get_tokenizer_path
from visitloom.sources.dataset import table_path

SURROGATE_KEY_SETTING = "spark.visitloom.surrogates.secret"

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a dataset table from Parquet without enforcing a schema."""
    return spark.read.parquet(table_path(folder, table_name))


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Test whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null IDs are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def create_packing_encoder(tokenizer_folder: str | None = None) -> Encoder:
    return Encoder(get_tokenizer_path("word_bpe_49k.json", tokenizer_folder), end_id=0)


def create_storage_encoder(tokenizer_folder: str | None = None) -> Encoder:
    return Encoder(get_tokenizer_path("byte_bpe_50k.json", tokenizer_folder), end_id=2)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key for generating PII surrogates.

    The default key is public and lets anyone test guesses of the original values. Set your own for real data.
    """
    return spark.conf.get(SURROGATE_KEY_SETTING, "public demonstration key")
