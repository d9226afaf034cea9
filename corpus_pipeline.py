"""Build a filtered, deduplicated, mixed and tokenised training corpus from raw documents.

Every stage takes (spark, docs, data_dir) and processes the full output of the previous stage. All
stages except the last return rows with the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbcast.llm import bpe, settings
from ebbcast.llm.exact_dedup import drop_exact_duplicates
from ebbcast.llm.mixing import Mixture
from ebbcast.llm.quality import drop_low_quality
from ebbcast.llm.simhash import drop_near_duplicates
from ebbcast.llm.tables import read_corpus
from ebbcast.sources.stored import publish
from ebbcast.sources.workspace import resolve_output_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop low-quality documents using thresholds calibrated on the labels in ``data_dir``."""
    return drop_low_quality(docs, read_corpus(spark, data_dir, "labels"))


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents by text, keeping the largest doc_id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest doc_id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources to their target weights, returning one row per document and epoch."""
    mixed = Mixture(docs, settings.DEFAULT_MIX_CONFIG).documents()
    return mixed.withColumn("n_chars", F.length("text").cast("bigint"))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and the decoded text."""
    return bpe.with_digests(bpe.round_trip(docs, settings.load_tokenizer())).drop(
        "text"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenise),
]


def run(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the final stage's output.

    Each stage writes Parquet to ``<output_dir>/<stage name>``, which the next stage reads.
    """
    output_root = resolve_output_dir(spark, output_dir, "corpus")
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, data_dir), f"{output_root}/{name}")
    return docs
