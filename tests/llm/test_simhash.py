import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from quotemill.llm import queries
from quotemill.llm.simhash import (
    build_bucket_masks,
    drop_near_duplicates,
    find_near_duplicates,
    build_candidate_tile_pairs,
)
from tests.llm.corpora import (
    ascii_lower,
    create_documents_df,
    run_duckdb_query,
    make_edge_case_rows,
    sort_rows,
    prose,
    create_documents_from_texts,
)
from tests.support import collect_rows, values


def _compute_reference_simhash(text: str | None) -> int:
    words = ascii_lower(text).encode().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bit_columns = zip(
        *(f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles)
    )
    return int(
        "".join("01"[2 * bits.count("1") > len(shingles)] for bits in bit_columns)
        or "0",
        2,
    )


def _find_duplicates_brute_force(rows: list[tuple], radius: int = 4) -> list[tuple]:
    fingerprints = [
        (doc_id, _compute_reference_simhash(text)) for doc_id, text, *_ in rows
    ]
    components = {fingerprint: {fingerprint} for _, fingerprint in fingerprints}
    for a in components:
        for b in components:
            if (a ^ b).bit_count() <= radius and components[a] is not components[b]:
                components.update(
                    dict.fromkeys(merged := components[a] | components[b], merged)
                )
    fingerprints_with_id = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in fingerprints
        if doc_id is not None
    ]
    return sort_rows(
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other_fingerprint in fingerprints_with_id
                    if other_fingerprint in components[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprints
    )


@pytest.fixture(scope="module")
def drifting():
    """Return edge-case rows, exact duplicates, unrelated texts and a chain of successive one-word edits."""
    rng = random.Random(5)
    words = prose(rng, 400).split()
    rows = make_edge_case_rows()
    for doc_id in rng.sample(range(120), 120):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    return rows + [
        (n, "Copied  TEXT" if n % 2 else prose(rng, rng.randint(1, 9)))
        for n in range(200, 500)
    ]


@pytest.mark.parametrize(("radius", "tile_size"), [(4, 3), (6, 2048)])
def test_connected_components_match_brute_force_reference(
    spark, drifting, radius, tile_size
):
    result = find_near_duplicates(
        create_documents_df(spark, drifting), radius=radius, tile_size=tile_size
    )
    actual = sort_rows(
        (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"])
        for row in collect_rows(result)
    )
    assert actual == _find_duplicates_brute_force(drifting, radius)
    edit_chain = {
        doc_id: (fingerprint, component_id)
        for doc_id, fingerprint, component_id in actual
        if doc_id in range(120)
    }
    assert any(
        (fingerprint ^ edit_chain[component_id][0]).bit_count() > radius
        for fingerprint, component_id in edit_chain.values()
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.sets(st.integers(0, 63), max_size=7), st.integers(0, 40))
def test_at_least_one_mask_excludes_all_flipped_bits_within_radius(
    flipped_bits, n_bits
):
    assert any(
        all(not mask >> bit & 1 for bit in flipped_bits)
        for mask in build_bucket_masks(len(flipped_bits), n_bits)
    )


def test_splits_skewed_bucket_into_small_tiles_and_prunes_distant_pairs(spark):
    skewed_df = spark.range(4000).selectExpr(
        "shiftleft(xxhash64(id), 24) as fingerprint"
    )
    pairs = collect_rows(build_candidate_tile_pairs(skewed_df, radius=1, tile_size=100))
    assert max(len(pair["left"]) for pair in pairs) < 150
    assert max(Counter(pair["mask"] for pair in pairs).values()) < 0.5 * (40 * 41 / 2)


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [(5, "a b"), (3, "A  b"), (3, "A  b"), (3, "a B"), (3, "other")]
    rows += [(None, "a b"), (None, "lone"), (8, None), (9, "")]
    docs = create_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sort_rows(
        (row["doc_id"], ascii_lower(row["text"]).split())
        for row in collect_rows(deduplicated)
    ) == [(3, ["a", "b"]), (3, ["other"]), (8, []), (None, ["lone"])]


def test_empty_input_returns_no_groups(spark):
    assert values(find_near_duplicates(create_documents_from_texts(spark))) == []


def test_query_matches_brute_force_reference(spark, given_dir):
    rows = [
        tuple(row.values())
        for row in run_duckdb_query(given_dir, "SELECT doc_id, text FROM documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in _find_duplicates_brute_force(rows)
    ]
    assert values(queries.near_copies(spark, given_dir)) == expected
