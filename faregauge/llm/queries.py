"""End-to-end jobs that run each corpus operator on a data directory with production settings.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html) as ``<name>.parquet``.
"""

import os
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregauge.llm.embedding_dedup import cluster_embeddings
from faregauge.llm.licenses import scan_licenses
from faregauge.llm.mixing import Source, mix_sources
from faregauge.llm.neighbours import VectorIndex
from faregauge.llm.packing import pack_documents
from faregauge.llm.quality import fit_quality_model, quality_scores
from faregauge.llm.simhash import cluster_by_simhash
from faregauge.llm.substring_dedup import deduplicate_texts
from faregauge.llm.tokens import ids_checksum
from faregauge.llm.toxicity import fit_toxicity_model, score_toxicity
from faregauge.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    derive_seed_hosts,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
NUM_NEIGHBOURS = 5
QUERY_ID_STEP = 50
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table. Single-file tables are repartitioned, as they may be one row group."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    is_single_file = len(df.inputFiles()) == 1
    return (
        df.repartition(spark.sparkContext.defaultParallelism) if is_single_file else df
    )


def source_weights(sources: Sequence[Source]) -> list[int]:
    """Return one weight per source, cycling through :data:`SOURCE_WEIGHTS` in order."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents using the tokenizer in ``$TOKENIZER_DIR`` and add a checksum per chunk."""
    chunks = pack_documents(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    checksum = ids_checksum("ids", "length").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on unlabelled documents and return each one's score and ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents")
    return quality_scores(docs, fit_quality_model(docs))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and classify how restrictive they are."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate cluster with its label, and whether it is kept."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    usage = mix_sources(
        read_table(spark, data_dir, "documents"), source_weights
    ).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of vectors whose id is a multiple of :data:`QUERY_ID_STEP`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    index = VectorIndex.build(embeddings)
    return index.search(
        queries, NUM_NEIGHBOURS, index.cells_for_recall(queries, NUM_NEIGHBOURS)
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate cluster."""
    clusters = cluster_by_simhash(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~_is_holdout())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation."""
    pages = read_table(spark, data_dir, "pages")
    return filter_urls(pages, URL_RULES, derive_seed_hosts(pages, URL_RULES))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents and report what was removed."""
    return deduplicate_texts(read_table(spark, data_dir, "documents"))


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
