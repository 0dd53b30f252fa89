"""Preprocess raw documents into token ids for training.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All but the last preserve the columns of ``docs``. The underlying operators define how nulls, ties,
duplicate rows and extra columns are handled. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from playtally.llm.bpe import Tokenizer, read_ranks
from playtally.llm.divergence import drop_low_quality, fit_references
from playtally.llm.jaccard import drop_near_duplicates
from playtally.llm.jobs import SOURCE_WEIGHT_CYCLE
from playtally.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from playtally.llm.winnowing import drop_repeated_runs
from playtally.scratch import materialize
from playtally.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or diverge from their language reference."""
    return drop_low_quality(docs, fit_references(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines and drop any documents left empty."""
    return drop_repeated_runs(docs).withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match each source's target share of words."""
    return apply_mix(
        docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with its ``token_ids`` and the token count, ``n_tokens``."""
    encoded = Tokenizer(spark, read_ranks()).encode(docs)
    return encoded.drop("text").withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``STAGES`` on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
