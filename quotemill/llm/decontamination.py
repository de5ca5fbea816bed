"""Benchmark contamination detection with a positional inverted index, using only DataFrame operations.

The index is a materialized table of postings (term, document, position). Phrase search begins with
the rarest term: each of its positions, minus its offset in the phrase, is a candidate start.
Intersecting these with the offset-adjusted postings of the second rarest term removes nearly all
false positives. Posting lists for common terms are then read only for the remaining documents.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_remove,
    asc_nulls_first,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
)

from quotemill.llm.text import (
    ROW_KEY,
    ascii_lower,
    id_or_zero,
    row_hash,
    row_key,
    text_or_empty,
)
from quotemill.sources.scratch import broadcast_if_small, materialize

# Matches runs of non-alphanumeric ASCII characters.
_WORD_SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Sentinel term appended to each document. It never matches a word, and its position is the document length.
_END_MARKER = ""

# Posting lists are joined in blocks of 2**_BLOCK_BITS positions to avoid a quadratic join when a term
# repeats throughout a document.
_BLOCK_BITS = 5

_CANDIDATE_KEY = [*ROW_KEY, "phrase_id", "start"]


def _split_words() -> Column:
    """Split text into words, preserving case. Lowercasing happens after the explode, where Spark can use codegen."""
    return array_remove(split(text_or_empty(), _WORD_SEPARATOR), "")


def benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return ``item_id`` and ``phrase`` per ``width``-word sliding window; a shorter non-empty item is one window."""
    starts = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    phrases = transform(
        starts, lambda start: array_join(F.slice("words", start, width), " ")
    )
    windows = benchmark.select("item_id", _split_words().alias("words")).select(
        "item_id", explode(phrases).alias("phrase")
    )
    return (
        windows.filter("phrase <> ''")
        .withColumn("phrase", ascii_lower(col("phrase")))
        .distinct()
    )


def _assign_phrase_ids(phrases: DataFrame) -> DataFrame:
    """Assign a ``phrase_id`` to each distinct ``phrase``, materializing it so task retries cannot change the ids."""
    phrases_with_ids = (
        phrases.select("phrase")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    return materialize(phrases_with_ids, "phrases")


def _intersect_postings(
    candidates: DataFrame, postings: DataFrame, terms: DataFrame, slop: int
) -> DataFrame:
    """Return postings of each candidate's ``terms`` within ``slop`` of the expected position, with the ``distance``."""
    expected_pos = col("start") + col("offset")
    blocks = sequence(
        shiftright(expected_pos - slop, _BLOCK_BITS),
        shiftright(expected_pos + slop, _BLOCK_BITS),
    )
    probes = candidates.join(broadcast_if_small(terms), "phrase_id").withColumn(
        "block", explode(blocks)
    )
    term_postings = postings.join(
        broadcast_if_small(terms.select("term").distinct()), "term", "semi"
    )
    return (
        term_postings.withColumn("block", shiftright("position", _BLOCK_BITS))
        .join(probes, [*ROW_KEY, "block", "term"])
        .withColumn("distance", F.abs(col("position") - expected_pos))
        .filter(col("distance") <= slop)
    )


class PositionalIndex:
    """Inverted index backed by a stored table of postings (``term``, ``doc_id``, ``row_hash``, ``position``).

    Terms are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Positions are
    zero-based. To persist an index, write ``postings``, then read them back and pass them to the constructor.
    """

    def __init__(self, postings: DataFrame):
        self.postings = postings

    @classmethod
    def build(
        cls, docs: DataFrame, vocabulary: DataFrame | None = None
    ) -> "PositionalIndex":
        """Index all words in ``docs``, or only those in ``vocabulary.term``, without shuffling the corpus."""
        tokenized = docs.select(
            "doc_id",
            row_hash().alias("row_hash"),
            array_append(_split_words(), _END_MARKER).alias("terms"),
        )
        postings = tokenized.select(
            "doc_id", "row_hash", posexplode_outer("terms").alias("position", "term")
        )
        postings = postings.withColumn("term", ascii_lower(col("term")))
        if vocabulary is not None:
            end_marker = docs.sparkSession.range(1, numPartitions=1).select(
                lit(_END_MARKER)
            )
            terms = materialize(
                vocabulary.select("term").union(end_marker).distinct(), "vocabulary"
            )
            postings = postings.join(broadcast_if_small(terms), "term", "semi")
        return cls(materialize(postings, "postings"))

    def lengths(self) -> DataFrame:
        """Return ``doc_id``, ``row_hash`` and ``n_words`` for each indexed row."""
        return self.postings.filter(col("term") == _END_MARKER).selectExpr(
            "doc_id", "row_hash", "bigint(position) n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find occurrences of each ``phrase``, given as words separated by single spaces.

        Returns ``doc_id``, ``row_hash``, ``phrase``, ``start``, ``length`` and ``displacement``. An exact
        match has displacement 0. A proximity match is anchored on the phrase's rarest term, with every
        other term at most ``displacement`` <= ``slop`` from its expected position.
        """
        terms = materialize(
            self._ranked_terms(_assign_phrase_ids(phrases)), "phrase-terms"
        )
        rarest = broadcast_if_small(terms.filter("rank = 1"))
        postings = self.postings.withColumn("doc", id_or_zero())

        anchors = postings.join(rarest, "term").withColumn(
            "start", col("position") - col("offset")
        )
        second_rarest = terms.filter("rank = least(2, length)")
        pair_matches = _intersect_postings(
            anchors.select(*_CANDIDATE_KEY).distinct(), postings, second_rarest, slop
        )
        candidates = materialize(
            pair_matches.select(*_CANDIDATE_KEY).distinct(), "phrase-candidates"
        )

        candidate_postings = postings.join(
            broadcast_if_small(candidates.select("row_hash").distinct()),
            "row_hash",
            "semi",
        )
        return (
            _intersect_postings(candidates, candidate_postings, terms, slop)
            .groupBy(*_CANDIDATE_KEY, "doc_id", "offset")
            .agg(F.min("distance").alias("distance"))
            .groupBy(*_CANDIDATE_KEY, "doc_id")
            .agg(count("*").alias("found"), F.max("distance").alias("displacement"))
            .join(rarest, "phrase_id")
            .filter("found = length")
            .select("doc_id", "row_hash", "phrase", "start", "length", "displacement")
        )

    def _ranked_terms(self, phrases: DataFrame) -> DataFrame:
        """Explode phrases into terms, each with its ``offset`` and its ``rank`` by ascending corpus frequency."""
        words = split("phrase", " ")
        terms = phrases.select(
            "*", size(words).alias("length"), posexplode(words).alias("offset", "term")
        )
        rank_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        frequencies = broadcast_if_small(
            materialize(self.postings.groupBy("term").count(), "frequencies")
        )
        return (
            terms.join(frequencies, "term", "left")
            .withColumn("rank", row_number().over(rank_window))
            .drop("count")
        )


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, width: int, slop: int
) -> tuple[PositionalIndex, DataFrame]:
    windows = materialize(benchmark_windows(benchmark, width), "benchmark-windows")
    index = PositionalIndex.build(
        docs, windows.select(explode(split("phrase", " ")).alias("term"))
    )
    return index, index.search(windows, slop).join(
        broadcast_if_small(windows), "phrase"
    )


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 2
) -> DataFrame:
    """Return ``PositionalIndex.search`` results for every window of each ``benchmark`` item (``item_id``, ``text``)."""
    return _search_benchmark(docs, benchmark, width, slop)[1]


def contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``near_item_ids`` for each row of ``docs``.

    ``n_hit`` counts the words covered by an exact match of any window, and ``item_ids`` lists those
    windows' items. ``near_item_ids`` lists the items with only proximity matches. Both arrays
    hold the ids as sorted strings, and their length is bounded by the benchmark size.

    Null text has no words, and long texts are not truncated. Duplicate rows get the same result,
    and duplicate items count once. Rows with a shared or null ``doc_id`` are each evaluated on their
    own text. An item with a null id counts towards ``n_hit`` but is not listed. Other columns are ignored.
    An empty benchmark produces no matches, and an empty corpus produces an empty result.
    """
    index, matches = _search_benchmark(docs, benchmark, width, slop)
    is_exact = col("displacement") == 0
    item_id = col("item_id").cast("string")
    match_end = when(is_exact, col("start") + col("length"))
    preceding_window = (
        Window.partitionBy(*ROW_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_word_count = greatest(
        match_end - greatest("start", F.max(match_end).over(preceding_window)), lit(0)
    )
    match_stats = (
        matches.withColumn("doc", id_or_zero())
        .withColumn("new_words", new_word_count)
        .groupBy(*ROW_KEY)
        .agg(
            F.sum("new_words").alias("n_hit"),
            collect_set(when(is_exact, item_id)).alias("exact_items"),
            collect_set(item_id).alias("all_items"),
        )
    )
    return (
        index.lengths()
        .withColumn("doc", id_or_zero())
        .join(match_stats, ROW_KEY, "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) as n_hit",
            "coalesce(sort_array(exact_items), array()) as item_ids",
            "coalesce(sort_array(array_except(all_items, exact_items)), array()) as near_item_ids",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows of ``docs`` that match a benchmark window within ``slop``. See ``contamination`` for edge cases."""
    matches = benchmark_matches(docs, benchmark, width, slop)
    contaminated_keys = materialize(
        matches.select(id_or_zero().alias("doc"), "row_hash").distinct(), "contaminated"
    )
    keyed_docs = docs.select(struct("*").alias("row"), *row_key())
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys), ROW_KEY, "anti"
    ).select("row.*")
