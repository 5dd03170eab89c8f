"""Built-in corpus queries. Each takes a Spark session and a dataset folder.

The folder contains `documents` (doc_id, text, lang, ...), `benchmark` (item_id, text), `pages` (page_id, url) and
`embeddings` (vec_id, embedding), each stored as `<table>.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.llm.decontamination import find_leaks
from visitloom.llm.language_id import train_language_identifier
from visitloom.llm.language_model import train_language_model
from visitloom.llm.license_templates import BASE_TEMPLATES
from visitloom.llm.licenses import scan_licenses
from visitloom.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from visitloom.llm.neighbours import build_index, search_index
from visitloom.llm.packing import pack_documents
from visitloom.llm.pii import replace_pii
from visitloom.llm.settings import (
    URL_RULES,
    in_fold,
    create_packing_encoder,
    read_corpus_table,
    create_storage_encoder,
    get_surrogate_key,
)
from visitloom.llm.token_files import read_token_files, write_token_files
from visitloom.llm.url_filter import apply_url_rules, create_rules_df
from visitloom.plans.lineage import create_temp_folder


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's licences, and the places at which it names the MIT, Apache or General Public License."""
    base_names = [template.name for template in BASE_TEMPLATES]
    scanned_df = scan_licenses(read_corpus_table(spark, folder, "documents"))
    return scanned_df.withColumn(
        "base", F.filter("matches", lambda match: match.template.isin(base_names))
    ).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS long) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items quoted in each document, with their positions."""
    return find_leaks(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "benchmark"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under recurrent and unigram models trained on an 80% split."""
    docs_df = read_corpus_table(spark, folder, "documents")
    is_held_out = in_fold(1)
    model = train_language_model(docs_df.filter(~is_held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def sequence_packing(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token ID checksum."""
    chunks_df = pack_documents(
        read_corpus_table(spark, folder, "documents"),
        create_packing_encoder(tokenizer_folder),
    )
    return chunks_df.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 vectors by inner product for each vector whose ID is divisible by 20."""
    embeddings_df = read_corpus_table(spark, folder, "embeddings")
    return search_index(
        build_index(embeddings_df), embeddings_df.filter("vec_id % 20 = 0"), k=20
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and per-language word spans with a model trained on an 80% split."""
    docs_df = read_corpus_table(spark, folder, "documents")
    is_held_out = in_fold(0)
    predictions_df = train_language_identifier(docs_df.filter(~is_held_out)).identify(
        docs_df
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def pii_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII and secrets in each document with surrogates, and report the positions of the replacements."""
    docs_df = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    replaced_df = replace_pii(docs_df, get_surrogate_key(spark), report_as="entities")
    return replaced_df.selectExpr(
        "doc_id", "text", "CAST(size(entities) AS long) AS n_entities", "entities"
    )


def packed_token_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write documents to bit-packed token files, then read them back to report each document's offset and checksum."""
    output = output or create_temp_folder(spark).path
    write_token_files(
        read_corpus_table(spark, folder, "documents"),
        create_storage_encoder(tokenizer_folder),
        output,
    )
    return read_token_files(spark, output).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    return apply_url_rules(
        read_corpus_table(spark, folder, "pages"), create_rules_df(spark, URL_RULES)
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles, and flag the document to keep in each group."""
    return near_duplicate_groups(
        read_corpus_table(spark, folder, "documents"), SimilarityConfig(shingle_words=4)
    )
