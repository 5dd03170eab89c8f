"""Replace PII and secrets with realistic surrogates, using only built-in DataFrame functions.

Email addresses, phone, card, account and social security numbers, network addresses and secrets are scoped to the
corpus: each maps to one unique surrogate across all documents. Names have the same one-to-one mapping, but are scoped
to their document. Only documents that contain a mention are materialized or shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitloom.llm.pii_mentions import (
    NAME,
    canonicalize,
    parse_mention,
    has_mentions,
    mention_pattern,
    name_parts,
)
from visitloom.llm.surrogates import assign_surrogates, match_mention_format
from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import materialize, staging

_ENTITIES_TYPE = "array<struct<first_char: long, kind: string, surrogate: string>>"
_CORPUS_SCOPE = -1


def replace_pii(docs: DataFrame, key: str, report_as: str | None = None) -> DataFrame:
    """Replace PII in `text` with surrogates, keeping all rows and columns. Deterministic for a given key and corpus.

    If `report_as` is given, that column lists each replacement's `first_char` (0-based offset in the new text), `kind`
    and `surrogate`; it never includes the original values. Null and empty texts, and texts without mentions, are
    unchanged. No other column is inspected, so duplicate rows and null ids get no special handling. An existing
    column named `report_as` is overwritten. Empty input returns no rows.
    """
    has_pii = has_mentions(F.col("text"))
    with staging(docs.sparkSession) as stage:
        pii_docs = stage(_split_at_mentions(docs.filter(has_pii)))
        mentions = _explode_mentions(pii_docs)
        entities = stage(
            mentions.select("scope", "kind", "value", "role", "gender").distinct()
        )
        mentions = skew_join(
            mentions,
            assign_surrogates(entities, key, stage),
            "value",
            also_on=["scope", "kind"],
        )

        replacements = F.coalesce("fills", F.array())
        text = F.array_join(
            F.zip_with(
                "gaps",
                replacements["text"],
                lambda gap, replacement: F.concat_ws("", gap, replacement),
            ),
            "",
        )
        report = F.transform(
            replacements, lambda replacement: replacement.dropFields("text")
        ).alias("report")
        joined = pii_docs.join(_collect_replacements(mentions), "row", "left")
        rewritten = materialize(
            joined.select(
                F.col("source").withField("text", text).alias("source"), report
            )
        )

    all_docs = rewritten.union(
        docs.filter(~has_pii).select(F.struct("*"), F.array().cast(_ENTITIES_TYPE))
    )
    source = (
        F.col("source").withField(report_as, F.col("report"))
        if report_as
        else F.col("source")
    )
    return all_docs.select(source.alias("source")).select("source.*")


def _split_at_mentions(docs: DataFrame) -> DataFrame:
    """Split each text into `mentions` and the `gaps` around them, with a row id and the other columns as `source`."""
    with_name_parts = docs.select(
        F.struct("*").alias("source"), "text", name_parts(F.col("text")).alias("parts")
    )
    matches = F.regexp_extract_all("text", F.col("pattern"), 0)
    return with_name_parts.withColumn(
        "pattern", mention_pattern(F.col("parts"))
    ).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("source").withField("text", F.lit("")).alias("source"),
        F.transform(
            matches, lambda mention: parse_mention(mention, F.col("parts"))
        ).alias("mentions"),
        F.split("text", F.col("pattern")).alias("gaps"),
    )


def _explode_mentions(pii_docs: DataFrame) -> DataFrame:
    """Return one row per mention, with its index (`place`), preceding `gap` length, and entity `scope` and `value`."""
    with_gaps = F.zip_with(
        "mentions", "gaps", lambda mention, gap: mention.withField("gap", F.length(gap))
    )
    exploded = pii_docs.select(
        "row", F.posexplode(F.array_compact(with_gaps)).alias("place", "mention")
    )
    return exploded.select("row", "place", "mention.*").withColumns(
        {
            "scope": F.when(F.col("kind") == NAME, F.col("row")).otherwise(
                _CORPUS_SCOPE
            ),
            "value": canonicalize(F.col("kind"), F.col("written")),
        }
    )


def _collect_replacements(mentions: DataFrame) -> DataFrame:
    """Collect each document's replacements into an array sorted by position."""
    formatted = mentions.withColumn(
        "surrogate",
        match_mention_format(F.col("written"), F.col("kind"), F.col("surrogate")),
    )
    end_offset = F.sum(F.col("gap") + F.length("text")).over(
        Window.partitionBy("row").orderBy("place")
    )
    return (
        formatted.withColumn("text", F.concat("lead", "surrogate", "tail"))
        .withColumn("first_char", end_offset - F.length("tail") - F.length("surrogate"))
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("first_char", "kind", "surrogate", "text"))
            ).alias("fills")
        )
    )
