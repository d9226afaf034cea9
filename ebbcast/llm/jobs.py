"""Job entry points for the corpus operators, over the documents, labels and pages tables."""

from __future__ import annotations

from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbcast.llm import (
    bpe,
    settings,
    simhash,
    substring_dedup,
    toxicity,
    url_filter,
    web_archive,
)
from ebbcast.llm.exact_dedup import mark_exact_duplicates
from ebbcast.llm.language_id import identify_languages
from ebbcast.llm.language_model import LanguageModel
from ebbcast.llm.mixing import Mixture
from ebbcast.llm.quality import RiskBound, evaluate_quality
from ebbcast.llm.tables import read_corpus
from ebbcast.sources.tables import create_local_dataframe
from ebbcast.sources.workspace import resolve_output_dir


def find_repeated_passages(
    spark: SparkSession, data_dir: str, *, window: int = substring_dedup.WINDOW_WORDS
) -> DataFrame:
    """Count the words in long passages that each document repeats from earlier documents.

    Also returns the duplicate word ranges and a SHA-256 digest of the deduplicated text.
    """
    docs = read_corpus(spark, data_dir, "documents")
    return substring_dedup.remove_repeated_passages(docs, window).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("text", 256).alias("kept_sha256"),
        "removed",
    )


def build_page_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads and return the catalogue."""
    archive_dir = resolve_output_dir(spark, output_dir, "archives")
    web_archive.archive_pages(
        read_corpus(spark, data_dir, "pages"), archive_dir, min_revisit_bytes
    )
    return web_archive.read_catalogue(spark, archive_dir)


def import_pages(spark: SparkSession, archives: str) -> DataFrame:
    """Read a WARC file or directory of WARC files into a DataFrame with the pages schema."""
    return web_archive.read_html_pages(spark, archives)


def classify_page_urls(
    spark: SparkSession, data_dir: str, *, rules_path: str | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    ``rules_path`` points to a Parquet table of (host, path, verdict) that replaces the default
    rules.
    """
    if rules_path:
        rules = spark.read.parquet(rules_path)
    else:
        rules = create_local_dataframe(
            spark, settings.URL_RULES, url_filter.RULE_SCHEMA
        )
    return url_filter.apply_url_rules(read_corpus(spark, data_dir, "pages"), rules)


def compute_toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = settings.TOXICITY_THRESHOLD,
    max_labelled: int = toxicity.MAX_LABELLED,
) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the labels for evaluation."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    train_labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    scores = toxicity.score_toxicity(
        docs, toxicity.ToxicityModel.fit(docs, train_labels, max_labelled)
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and which group member is kept."""
    return mark_exact_duplicates(read_corpus(spark, data_dir, "documents"))


def find_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_corpus(spark, data_dir, "documents")
    return simhash.near_duplicate_groups(docs, shingle_words, max_distance)


def detect_page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each page's language using a model trained on the documents' language labels."""
    model = LanguageModel.fit(read_corpus(spark, data_dir, "documents"))
    return identify_languages(read_corpus(spark, data_dir, "pages"), model)


def compute_token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and token ID and text digests."""
    docs = read_corpus(spark, data_dir, "documents")
    round_tripped = bpe.round_trip(docs, settings.load_tokenizer(tokenizer_path))
    return bpe.with_digests(round_tripped).drop("ids", "text")


def assess_document_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    stratum: str = "lang",
    false_rejection: float = RiskBound.false_rejection,
    confidence: float = RiskBound.confidence,
) -> DataFrame:
    """Compute document quality metrics and apply cutoffs that bound the false rejection rate."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    return evaluate_quality(
        docs, labels, stratum, RiskBound(false_rejection, confidence)
    )


def mix_sources(spark: SparkSession, data_dir: str, **recipe: Any) -> DataFrame:
    """Mix the sources to their target weights and return the sampled word count per document.

    Keyword arguments override fields of the default ``MixConfig``.
    """
    docs = read_corpus(spark, data_dir, "documents")
    return Mixture(docs, replace(settings.DEFAULT_MIX_CONFIG, **recipe)).usage()
