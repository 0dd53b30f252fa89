"""Jobs that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

import hashlib
import logging

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    length,
    regexp_extract,
    sha2,
    size,
    struct,
    when,
)
from pyspark.sql.types import StringType

from playtally.llm import warc
from playtally.llm.batches import BatchTransform, apply_batch_transforms
from playtally.llm.bpe import Tokenizer, to_id_arrays, read_ranks
from playtally.llm.divergence import fit_references, evaluate_quality
from playtally.llm.jaccard import jaccard_components
from playtally.llm.line_blocks import extract_main_text
from playtally.llm.mixing import assign_cyclic_weights, plan_mix
from playtally.llm.prefix_forest import nearest_neighbours
from playtally.llm.surrogates import replace_personal_data
from playtally.llm.url_filter import extract_host, classify_urls
from playtally.llm.winnowing import delete_repeated_runs
from playtally.scratch import materialize, temporary_dir
from playtally.sources.tables import read_table

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
QUERY_ID_STEP = 50
SECRET_SETTING = "spark.playtally.surrogates.secret"
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# A domain with one of these words in its first label goes on the default blocklist.
UNWANTED_DOMAIN_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "porn",
    "spam",
    "xxx",
)

_log = logging.getLogger(__name__)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality counts and verdict using references fitted on the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return evaluate_quality(docs, fit_references(docs)).drop("text", "lang")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to sample from each document for a mix as large as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)).drop("key")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0), embeddings, k=5
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = Tokenizer(spark, read_ranks(folder=tokenizer_dir))
    transforms = [
        tokenizer.encoding("text", "token_ids"),
        tokenizer.decoding("token_ids", "decoded"),
        BatchTransform("token_ids", "ids_sha256", StringType(), lambda: _id_digests),
    ]
    return apply_batch_transforms(
        read_table(spark, data_dir, "documents"), transforms, keep=["doc_id"]
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC to the new directory ``output`` and return the captures read back."""
    archive_dir = output or f"{temporary_dir(spark, 'warc')}/archives"
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    page_id = regexp_extract(col("payload").cast("string"), r"\Apage-id: (\S+)", 1)
    records = warc.read_records(spark, archive_dir).select(
        "record_type",
        "record_id",
        "concurrent_to",
        "refers_to",
        when(col("record_type") == "metadata", page_id.try_cast("long")).alias(
            "page_id"
        ),
        when(
            col("record_type") == "response",
            struct(
                length("payload").cast("long").alias("bytes"),
                warc.payload_digest(col("payload")).alias("digest"),
            ),
        ).alias("payload"),
    )
    payload = coalesce("original.response.payload", "response.payload")
    return warc.with_originals(warc.assemble_captures(records)).select(
        _page_id("metadata").alias("page_id"),
        payload["bytes"].alias("payload_bytes"),
        payload["digest"].alias("payload_digest"),
        "response.record_type",
        _page_id("original.metadata").alias("refers_to"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data in each document with surrogates keyed by ``SECRET_SETTING``."""
    secret = spark.conf.get(SECRET_SETTING, "")
    if not secret:
        _log.warning(
            "%s is not set, so anyone can compute these surrogates", SECRET_SETTING
        )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, secret)


def url_verdicts(
    spark: SparkSession, data_dir: str, blocklist: str | None = None
) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``, falling back to a domain blocklist.

    ``blocklist`` is the path to text files with one domain per line. If omitted, the blocklist is
    built from the page domains that match ``UNWANTED_DOMAIN_WORDS``.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["verdict", "host", "path"])
    )
    blocked_domains = (
        spark.read.text(blocklist) if blocklist else _unwanted_domains(pages)
    )
    return classify_urls(pages, rules, blocked_domains.toDF("domain")).drop("url")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated runs of lines from the documents, keeping the first occurrence."""
    return delete_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    texts = extract_main_text(
        read_table(spark, data_dir, "pages"), keep=["page_id", "url"]
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def _id_digests(token_ids: pa.Array) -> pa.Array:
    digests = (
        hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest()
        for ids in to_id_arrays(token_ids)
    )
    return pa.array(digests, pa.string())


def _page_id(metadata_col: str) -> Column:
    return get(metadata_col, 0)["page_id"]


def _unwanted_domains(pages: DataFrame) -> DataFrame:
    pattern = (
        rf"(?<![^.])(?:[^.]*-)?(?:{'|'.join(UNWANTED_DOMAIN_WORDS)})(?:-[^.]*)?\..+"
    )
    domains = pages.select(
        regexp_extract(extract_host(col("url")), pattern, 0).alias("domain")
    )
    return materialize(domains.filter("domain != ''").distinct(), "blocklist")
