"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source is allocated a word budget and repeated for as many full epochs as the budget allows. To
fill the remainder, each document gets an exponential sampling key divided by its quality weight, and
documents are selected in key order until their cumulative word count is closest to the remaining budget.

The cumulative sum is computed hierarchically, first over key ranges and then within the range where the
budget is exhausted, so no task sorts an entire source. This yields one cutoff key per source, which is
applied to the documents in their existing partitions, so no text is shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    row_number,
    struct,
    try_divide,
    when,
)

from quotemill.llm.salting import slice_count
from quotemill.llm.text import text_or_empty, uniform, word_count
from quotemill.sources.scratch import broadcast_if_small, materialize

_MIN_QUALITY = 1e-6
_RANGES_PER_BLOCK = 256


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Map each source to its weight. Unlisted sources get 0 and are excluded from the mix."""
    weight_cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*weight_cases, lit(0.0))


def repeating_weights(pattern: Sequence[float]) -> Column:
    """Assign weights by cycling through ``pattern``, with sources in code point order and nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(weight) for weight in pattern]), source_index % len(pattern))


def prose_quality(text: Column) -> Column:
    """Return a cheap heuristic quality weight: 1 for plain prose, decreasing towards 0 as symbol density rises."""
    symbol_count = regexp_count(text, lit(r"[!#$%&*<=>^_{|}~]"))
    return 1 / (1 + 50 * symbol_count / (octet_length(text) + 1))


def _key_range() -> Column:
    """Bucket sampling keys into equal-width ranges on a log scale.

    Each range's expected fraction of a source's rows is at most 1/``resolution``, regardless of the weights.
    """
    return floor(log("key") * col("resolution"))


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value that exhausts each source's ``budget``, with its word count and remaining budget."""
    word_counts_df = df.groupBy("origin", "resolution", "budget", order_col).agg(
        F.sum("size").alias("words")
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("origin").orderBy(order_col)
    ) - col("words")
    return word_counts_df.withColumn("budget", col("budget") - preceding_words).filter(
        "budget > 0 and budget <= words"
    )


@dataclass(frozen=True, eq=False)
class Mix:
    """Configuration for a weighted mix of documents (``doc_id``, ``text``, ``source``).

    ``weight`` is evaluated on one row per source, with columns ``source`` and ``source_size``; for example,
    ``F.pow("source_size", 0.5)`` gives temperature sampling. The total budget, ``share`` times the corpus
    word count, is allocated by weight. Each target is capped at ``max_epochs`` times the source size, and
    the excess is redistributed to the other sources by weight. ``quality`` computes a document's sampling
    weight from its text and may reference any other column.

    Null text counts as zero words, and long texts are counted in full and never truncated. A null source
    is treated as a regular source. Sources with no words or no positive weight are excluded. Documents
    with null or non-positive quality are sampled last. Sampling keys depend only on ``seed``, ``doc_id``
    (which may be null) and the text, so runs are deterministic. Duplicate rows each count towards the
    budget but share a key and are selected together. Extra columns never collide with internal ones,
    and empty input returns an empty DataFrame.
    """

    weight: Column
    share: float = 1.0
    max_epochs: int = 3
    quality: Callable[[Column], Column] = prose_quality
    seed: int = 0

    def decisions(self, docs: DataFrame) -> DataFrame:
        """Return the sampling decision for each row.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (sampled words), ``source``, ``copies``.
        """
        keyed_df = materialize(docs.select("doc_id", *self._draw()), "mix-keys")
        return self._with_copies(keyed_df, self._cutoffs(keyed_df)).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies as taken",
            "origin.source",
            "copies",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset: each row of ``docs``, unchanged, repeated once per sampled copy."""
        cutoffs_df = self._cutoffs(materialize(docs.select(*self._draw()), "mix-keys"))
        copies_df = self._with_copies(
            docs.select(struct("*").alias("row"), *self._draw()), cutoffs_df
        )
        return copies_df.select(inline(array_repeat("row", col("copies"))))

    def _draw(self) -> list[Column]:
        """Build the sampling columns. ``origin`` wraps the source in a struct to make a null-safe join key."""
        text = text_or_empty()
        quality = nanvl(self.quality(text).cast("double"), lit(0.0))
        clamped_quality = least(
            greatest(quality, lit(_MIN_QUALITY)), lit(1 / _MIN_QUALITY)
        )
        return [
            struct(col("source").cast("string").alias("source")).alias("origin"),
            word_count(text).alias("size"),
            (-log(uniform(lit(self.seed), "doc_id", text)) / clamped_quality).alias(
                "key"
            ),
        ]

    def _targets(self, keyed_df: DataFrame) -> DataFrame:
        """Compute each source's target word count, number of full epochs and remaining ``budget``.

        Uses water-filling: sources saturate in order of capacity / weight. Each position in that order gives
        a candidate level (words per unit weight), assuming only the preceding sources are saturated. The
        actual level is the maximum of these candidates.
        """
        sources_df = (
            keyed_df.groupBy("origin")
            .agg(F.sum("size").alias("source_size"), count("*").alias("n_docs"))
            .withColumn("source", col("origin.source"))
            .withColumn("weight", greatest(self.weight, lit(0.0)))
            .withColumn(
                "capacity",
                when(col("weight") > 0, col("source_size") * self.max_epochs).otherwise(
                    0
                ),
            )
        )
        global_window = Window.partitionBy()
        saturation_window = Window.orderBy(try_divide("capacity", "weight"), "source")
        saturated_capacity = F.sum("capacity").over(saturation_window) - col("capacity")
        remaining_weight = (
            F.sum("weight").over(global_window)
            - F.sum("weight").over(saturation_window)
            + col("weight")
        )
        level = try_divide(
            F.sum("source_size").over(global_window) * self.share - saturated_capacity,
            remaining_weight,
        )
        n_slices = (
            col("n_docs")
            / F.sum("n_docs").over(global_window)
            * slice_count(keyed_df.sparkSession)
        )
        return (
            sources_df.withColumns({"level": level, "resolution": ceil(n_slices)})
            .withColumn(
                "target",
                least(F.max("level").over(global_window) * col("weight"), "capacity"),
            )
            .withColumn(
                "epochs", expr("if(source_size > 0, floor(target / source_size), 0)")
            )
            .selectExpr(
                "origin",
                "source_size",
                "target",
                "epochs",
                "resolution",
                "target - epochs * source_size as budget",
            )
        )

    def _cutoffs(self, keyed_df: DataFrame) -> DataFrame:
        """Return the targets with the cutoff key for each source's final partial epoch and whether it is inclusive."""
        targets_df = materialize(self._targets(keyed_df), "mix-targets")
        candidates_df = keyed_df.join(broadcast_if_small(targets_df), "origin")
        for key_range in (floor(_key_range() / _RANGES_PER_BLOCK), _key_range()):
            cutoff_ranges_df = materialize(
                _find_budget_cutoff(
                    candidates_df.withColumn("key_range", key_range), "key_range"
                ),
                "mix-ranges",
            )
            candidates_df = keyed_df.join(
                broadcast_if_small(cutoff_ranges_df), "origin"
            ).filter(key_range == col("key_range"))
        cutoff_keys_df = _find_budget_cutoff(candidates_df, "key").selectExpr(
            "origin", "key as cutoff", "2 * budget >= words as takes_cutoff"
        )
        return materialize(
            targets_df.join(cutoff_keys_df, "origin", "left"), "mix-cutoffs"
        )

    @staticmethod
    def _with_copies(keyed_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
        copies = expr(
            "int(epochs) + if(key < cutoff or key = cutoff and takes_cutoff, 1, 0)"
        )
        return keyed_df.join(
            broadcast_if_small(cutoffs_df), "origin", "left"
        ).withColumn("copies", copies)
