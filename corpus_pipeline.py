"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the dataset directory. All stages except the last
preserve the input columns. Each stage's output is materialized to the shared directory, so losing an executor never
triggers recomputation of an earlier stage. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.llm.decontamination import drop_contaminated
from visitloom.llm.language_id import train_language_identifier
from visitloom.llm.near_duplicates import drop_near_duplicates
from visitloom.llm.packing import pack_documents
from visitloom.llm.pii import replace_pii
from visitloom.llm.settings import (
    create_packing_encoder,
    read_corpus_table,
    get_surrogate_key,
)
from visitloom.plans.lineage import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no language covering at least 30% of its words.

    Gibberish and unknown languages are also dropped when their share of known character trigrams is far below normal.
    The model is trained on the input's `lang` column. Documents with a null `lang` are filtered by the same rules.
    """
    return train_language_identifier(docs).keep_identified(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest ID. Documents with no ID or no words are all kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from the dataset's benchmark. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and recompute `n_chars` (null for null text). No documents are dropped."""
    return replace_pii(docs, get_surrogate_key(spark)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their chunks into sequences. Null or empty text yields only the end-of-text token."""
    chunks_df = pack_documents(docs, create_packing_encoder())
    return chunks_df.repartition("sequence_id").sortWithinPartitions(
        "sequence_id", "offset"
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's `documents` table."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
