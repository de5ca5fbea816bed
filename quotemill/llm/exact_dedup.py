"""Exact deduplication with salted aggregation to handle skew, using only DataFrame operations.

Duplicates are aggregated in three stages, each with the full content in the grouping key:

1. map-side aggregation combines the duplicates within each task before the shuffle;
2. partial results are merged by digest and salt, which spreads a frequent text across many reducers;
3. the per-salt results of each digest are merged into one.

Only hot digests get more than one salt. The others are fully aggregated in stage 2 and go through
stage 3 without their content, so the corpus is shuffled only once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    sha2,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)

from quotemill.llm.salting import HotKeys
from quotemill.llm.text import ascii_lower, text_or_empty
from quotemill.sources.scratch import materialize


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def _aggregate_duplicate_groups(keyed_docs: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Aggregate rows with identical content. A key whose ``n_contents`` sums to more than one has a hash collision."""
    partial_groups = (
        hot_keys.salted(keyed_docs, spark_partition_id())
        .groupBy("key", "salt", "content")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    hot_key_content = when(col("salt").isNotNull(), col("content"))
    return (
        partial_groups.withColumn("content", hot_key_content)
        .groupBy("key", "content")
        .agg(
            F.max("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            expr("if(content is null, count(*), 1) as n_contents"),
        )
        .drop("content")
    )


def _assign_groups(keyed_docs: DataFrame) -> DataFrame:
    """Join each row to its duplicate group by key, resolving hash collisions by adding the content to the key."""
    doc_keys = materialize(keyed_docs.drop("content"), "digests")
    hot_keys = HotKeys(doc_keys, "key")
    groups = materialize(_aggregate_duplicate_groups(keyed_docs, hot_keys), "copies")
    collisions = (
        groups.groupBy("key")
        .agg(expr("sum(n_contents) > 1 as collides"))
        .filter("collides")
    )
    if collisions.isEmpty():
        return hot_keys.join(doc_keys, groups, xxhash64("doc_id"))
    resolved_key = when(col("collides"), to_json(array("key", "content"))).otherwise(
        col("key")
    )
    return _assign_groups(
        keyed_docs.join(collisions, "key", "left")
        .withColumn("key", resolved_key)
        .drop("collides")
    )


def exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = ascii_lower,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the content ``digest`` for each row of ``docs``.

    Texts are duplicates if they are identical after ``normalize``, and the largest ``doc_id`` in each
    group is kept. The result is exact with any ``digest``; a weak hash only affects performance.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows each count
    towards ``group_size`` and get the same result. A row with a null ``doc_id`` is kept only if its
    group has no non-null id. Other columns are ignored, and empty input produces an empty result.
    """
    normalized = docs.select("doc_id", normalize(text_or_empty()).alias("content"))
    keyed_docs = normalized.withColumn("digest", digest(col("content"))).withColumn(
        "key", col("digest").cast("string")
    )
    return _assign_groups(keyed_docs).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id as kept", "digest"
    )
