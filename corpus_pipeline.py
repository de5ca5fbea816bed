"""Training corpus pipeline: language filtering, near-deduplication, decontamination, source mixing and sharding.

Each stage takes the session, the previous stage's output and the table directory. All stages except the
last return input rows unmodified, including any extra columns. An empty input produces an empty result.
See the operators' docstrings for how each handles nulls, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm.decontamination import drop_contaminated
from quotemill.llm.language import LanguageModel
from quotemill.llm.queries import read_corpus_table, training_mix, training_shards
from quotemill.llm.simhash import drop_near_duplicates
from quotemill.sources.scratch import Scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on ``lang``, then drop texts that have no letters or clearly match no known language.

    Rows with a null ``lang`` are classified like any other. If every ``lang`` is null, the result is empty.
    """
    return LanguageModel.fit(docs).keep_identified(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster SimHash fingerprints linked by a Hamming distance of at most 4, keeping each cluster's lowest ``doc_id``."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a shorter item in full."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), width=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the training mix, emitting each document zero to three times with its original ``doc_id``."""
    return training_mix().apply(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row; each copy of a document gets its own slot."""
    return training_shards().apply(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's output is written as Parquet to the shared scratch directory and read back. A stage's
    temporary files and the previous stage's output are deleted as soon as that write completes.
    """
    docs = read_corpus_table(spark, sf_dir)
    previous_output = None
    for name, stage in STAGES:
        output = Scratch(spark, name)
        with Scratch.released_afterwards():
            docs = output.keep(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.release()
        previous_output = output
    return docs
