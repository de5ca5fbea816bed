"""Queries that run each corpus operator with its production parameters, given a SparkSession and a data directory.

The directory contains the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables. Spans and lists
are output as strings or digests so that runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    log1p,
    octet_length,
    sha2,
    transform,
)

from quotemill.llm.decontamination import contamination
from quotemill.llm.exact_dedup import exact_duplicates
from quotemill.llm.html_extraction import extract_main_text
from quotemill.llm.language import LanguageModel
from quotemill.llm.licenses import LicenseScanner
from quotemill.llm.mixing import Mix, repeating_weights
from quotemill.llm.pii import KINDS, find_personal_data
from quotemill.llm.quality import CompressionClassifier
from quotemill.llm.sharding import KdSharding, category
from quotemill.llm.simhash import find_near_duplicates
from quotemill.session import get_shuffle_partitions
from quotemill.sources.files import Folder
from quotemill.sources.tables import table_path

# A Parquet file of up to this size may be a single row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 1 << 20


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from ``data_dir``, repartitioning it for parallelism if it is a single small file."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    size_bytes = Folder(spark, path).size() if len(df.inputFiles()) == 1 else 0
    n_partitions = min(size_bytes // _MIN_BYTES_PER_TASK, get_shuffle_partitions(spark))
    return (
        df.repartition(n_partitions, df.columns[0])
        if n_partitions > 1 and size_bytes <= _ROW_GROUP_BYTES
        else df
    )


def training_mix() -> Mix:
    """Return a mix targeting the corpus word count, with source weights cycling 1, 2, 3 and at most three epochs."""
    return Mix(repeating_weights((1, 2, 3)), share=1.0, max_epochs=3)


def training_shards() -> KdSharding:
    """Configure 24 shards by language and length, so that batches from a single shard need little padding."""
    return KdSharding([category("lang"), log1p(octet_length("text"))], n_shards=24)


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is in the holdout fold, based on the CRC-32 of its id as a string."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def _format_spans(spans: Column) -> Column:
    formatted_spans = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted_spans, ",")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, with its source's size and target."""
    return training_mix().decisions(read_corpus_table(spark, data_dir))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by bytes, so adding a shard could move any row."""
    assignments_df = training_shards().assignments(read_corpus_table(spark, data_dir))
    return assignments_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, holding out the labels of a third of the documents."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(3, 1)
    classifier = CompressionClassifier.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return classifier.classify(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count per base PII kind, a digest of the base spans, and all detected spans."""
    base_spans = F.filter("spans", lambda span: span["base"])
    count_cols = [
        expr(
            f"bigint(size(filter(spans, span -> span.kind = '{kind.name}'))) as n_{kind.name}"
        )
        for kind in KINDS
        if kind.base
    ]
    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *count_cols,
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matching benchmark items."""
    docs = read_corpus_table(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return contamination(docs, benchmark, width=10, slop=2).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(item_ids, ','), 256) as items_sha256",
        "n_hit > 0 as contaminated",
        "bigint(size(near_item_ids)) as n_near_items",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring ASCII case."""
    return exact_duplicates(read_corpus_table(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its connected component at Hamming distance <= 4."""
    components_df = find_near_duplicates(
        read_corpus_table(spark, data_dir), shingle_words=4, radius=4
    )
    return components_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) as fingerprint",
        "component_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(4, 2)
    predictions_df = LanguageModel.fit(docs.filter(~held_out)).identify(docs)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's first and last licence mention offsets and the licences it mentions or quotes."""
    return (
        LicenseScanner()
        .scan(read_corpus_table(spark, data_dir))
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(mentions)) as n_base",
            "array_min(mentions.start) as first_word",
            "array_max(mentions.start) as last_word",
            "array_join(sort_array(array_distinct(mentions.label)), ',') as base_labels",
            "array_join(labels, ',') as labels",
            "score",
        )
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text and compute its length in code points."""
    texts_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("long"))
