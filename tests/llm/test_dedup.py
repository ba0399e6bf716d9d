"""Test the four deduplication operators against brute-force and SQL reference implementations."""

import hashlib
import random
from collections import Counter, defaultdict
from os.path import commonprefix

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.support import (
    documents,
    edited,
    make_edge_case_documents,
    generate_text,
    read_documents,
)
from tests.support.compare import assert_rows_equal, collect_rows
from tiffin.llm import duckdb_sql, exact_dedup, near_dedup, queries, suffix_array
from tiffin.llm.minhash import MultiIndex, compute_shingle_sets
from tiffin.llm.near_dedup import JaccardSimilarity
from tiffin.llm.substring_dedup import get_probe_lengths, remove_repeated_passages
from tiffin.llm.suffix_dedup import remove_repeated_strings


@pytest.fixture
def small_batches(configure):
    """Force blocks, tiles and shards to span several Arrow batches, as in a large corpus."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "23"})


def assert_same_rows(result, expected):
    assert Counter(map(repr, collect_rows(result))) == Counter(map(repr, expected))


@pytest.mark.parametrize("name", ["exact_dedup", "near_dedup", "substring_dedup"])
def test_query_matches_duckdb_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(getattr(duckdb_sql, name.upper()))
        result = getattr(queries, name)(spark, sample_dir)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())


@pytest.mark.parametrize(
    "digest", [exact_dedup.sha256_hex, lambda content: str(len(content) % 2)]
)
def test_exact_dedup_groups_by_content_despite_hash_collisions(
    spark, monkeypatch, digest
):
    monkeypatch.setattr(exact_dedup, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(exact_dedup, "SALTED_DIGESTS", 1)
    rows = make_edge_case_documents() + [
        (100 + n, generate_text(n % 3 and n % 20, 30)) for n in range(300)
    ]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[brute_force.ascii_lower(text)].append(doc_id)
    expected = []
    for content, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        content_hash = digest(content.encode())
        expected += [
            (i, ids[0], len(ids), rank == 0, content_hash) for rank, i in enumerate(ids)
        ]
    assert_same_rows(
        exact_dedup.duplicate_groups(documents(spark, rows), digest), expected
    )


def test_dedup_keeps_exactly_one_full_row_per_group(spark):
    rows = [
        (1, "a", "p"),
        (2, "A", "r"),
        (2, "A", "q"),
        (None, "b", None),
        (None, "b", None),
    ]
    rows += [(3, None, "s"), (4, "", "t"), (None, "a", "u")]
    docs = documents(spark, rows, "source string")
    exact_df = exact_dedup.drop_duplicates(docs)
    near_df = near_dedup.drop_near_duplicates(docs)
    assert exact_df.dtypes == near_df.dtypes == docs.dtypes
    columns = ["doc_id", "text", "source"]
    assert_rows_equal(exact_df.select(columns), [rows[2], rows[3], rows[6]])
    assert_rows_equal(near_df.select(columns), [rows[0], rows[3], rows[5], rows[6]])


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize("size", [2, 5])
def test_near_dedup_matches_brute_force_around_threshold(spark, monkeypatch, size):
    monkeypatch.setattr(near_dedup, "TILE_SIGNATURES", 16)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 3000)
    base_text = generate_text("hot", 50 * size)
    rows = make_edge_case_documents() + [
        (100 + n, edited(base_text, n, 1 + n % 6)) for n in range(90)
    ]
    chain_text = generate_text("chain", 50 * size)
    for step in range(25):
        chain_text = edited(chain_text, step, 3)
        rows.append((300 - step, chain_text))
    words = [f"w{n}" for n in range(size + 99)]
    rows += [(400 + start, " ".join(words[start:])) for start in (0, 20)] + [
        (399, " ".join(words[:-21]))
    ]

    expected = brute_force.find_near_duplicates(rows, size)
    assert (420, 80, 400, False) in expected and (399, 79, 399, True) in expected
    result = near_dedup.near_duplicate_groups(
        documents(spark, rows), JaccardSimilarity(size)
    )
    assert_rows_equal(result, expected)


def test_tiled_comparison_alone_finds_all_near_duplicates(spark, monkeypatch):
    empty_pairs = spark.createDataFrame(
        [], "source bigint, target bigint, distance int"
    )
    monkeypatch.setattr(near_dedup, "_close_neighbours", lambda *_: empty_pairs)
    monkeypatch.setattr(near_dedup, "TILE_SIGNATURES", 4)
    rows = [(n, edited(generate_text(n % 3, 100), n, n % 5)) for n in range(45)]
    result = near_dedup.near_duplicate_groups(
        documents(spark, rows), JaccardSimilarity(2)
    )
    assert_rows_equal(result, brute_force.find_near_duplicates(rows, 2))


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(5, 7, 2, 1), MultiIndex(9, 8, 0, 16)]
)
def test_signatures_within_radius_always_share_a_key(spark, index):
    rng = np.random.default_rng(0)
    left = rng.integers(2**index.bits, size=(200, index.length)).astype(np.uint16)
    # Worst case: all chunks but one have one more mismatch than allowed.
    positions = np.arange(index.length).reshape(index.chunks, -1)
    right = left.copy()
    for row in right:
        error_positions = rng.permuted(positions, axis=1)[
            :, : index.chunk_errors + 1
        ].ravel()
        row[rng.permutation(error_positions)[1:]] ^= 1 << int(rng.integers(index.bits))
    assert ((index.keys(left) == index.keys(right)).sum(axis=1) == 1).all()

    assert (index.unpack(index.pack(left)) == left).all()
    differences = index.differences(index.pack(left), index.pack(right))
    shared_keys = index.keys(left)[index.keys(left) == index.keys(right)]
    assert index.is_close(differences).all()
    chunks = index.chunks_of(shared_keys, index.pack(left))
    assert (index.first_shared_chunks(differences) == chunks).all()

    packed = zip(index.pack(left).tolist(), index.pack(right).tolist())
    pairs = spark.createDataFrame(list(packed), "a array<bigint>, b array<bigint>")
    assert_rows_equal(
        pairs.selectExpr(index.distance_sql("a", "b")).distinct(), [(index.radius,)]
    )


@pytest.mark.parametrize("shingles", [1, 2, 5])
def test_unrelated_short_texts_share_no_bucket(shingles):
    rows = [" ".join(f"w{n}x{pos}" for pos in range(shingles + 1)) for n in range(3000)]
    index = MultiIndex()
    keys = index.keys(index.symbols(*compute_shingle_sets(pa.array(rows), 2)))
    assert len(np.unique(keys)) == keys.size


@pytest.mark.parametrize("union", [10, 500])
def test_signature_distances_are_binomial_as_miss_chance_assumes(union):
    index, n_exclusive = MultiIndex(), union // 10
    words = [[f"w{n}x{pos}" for pos in range(union)] for n in range(2000)]
    left, right = (
        index.symbols(
            *compute_shingle_sets(pa.array([" ".join(row[span]) for row in words]), 1)
        )
        for span in (slice(n_exclusive, None), slice(-n_exclusive))
    )
    distances = (left != right).sum(axis=1)
    p_mismatch = 0.2 * (1 - 2**-index.bits)
    assert distances.mean() == pytest.approx(index.length * p_mismatch, rel=0.02)
    assert distances.var() == pytest.approx(
        index.length * p_mismatch * (1 - p_mismatch), rel=0.15
    )


def test_default_index_meets_documented_false_negative_rate():
    assert (
        MultiIndex().miss_chance(0.8) < 1e-5 and MultiIndex().miss_chance(0.85) < 1e-9
    )


def test_probe_lengths_double_up_to_window_size():
    assert get_probe_lengths(13, 50) == [13, 26, 50]
    assert get_probe_lengths(13, 5) == [5]


def test_substring_dedup_matches_brute_force_on_edge_cases(spark):
    shared_words = generate_text("edge", 51).split()
    rows = make_edge_case_documents()
    rows += [
        (50 + n, " ".join([f"a{n}", *shared_words[:n], f"z{n}"])) for n in (49, 50, 51)
    ]
    result = remove_repeated_passages(documents(spark, rows))
    assert_same_rows(result, brute_force.without_repeated_passages(rows, 50))


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize(("window", "first_length"), [(12, 2), (11, 11)])
def test_substring_dedup_matches_brute_force_on_two_word_vocabulary(
    spark, window, first_length
):
    rng = random.Random(window)
    rows = [
        (n // 2, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(80)
    ]
    result = remove_repeated_passages(documents(spark, rows), window, first_length)
    assert_same_rows(result, brute_force.without_repeated_passages(rows, window))


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\x00\x01\xff", bytes(range(256))])
@pytest.mark.parametrize("depth", [3, 20, 400])
def test_two_stage_sort_orders_all_suffixes(alphabet, depth):
    rng = random.Random(depth)
    for size in (0, 1, 2, 17, 300):
        content = bytes(rng.choices(alphabet, k=size)) + rng.choice(
            [b"\x01", b"a", b"\xff"]
        )
        data = np.frombuffer(content, np.uint8)
        suffixes = suffix_array.build_suffix_array(data, depth)
        prefixes = [content[start : start + depth] for start in suffixes]
        assert sorted(suffixes) == list(range(len(data))) and prefixes == sorted(
            prefixes
        )
        expected_lcp = [
            len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
        ]
        assert (
            suffix_array.build_lcp_array(data, suffixes, depth).tolist() == expected_lcp
        )


@pytest.mark.parametrize("shard_bytes", [2**18, 600])
def test_suffix_dedup_matches_brute_force_regardless_of_shard_size(spark, shard_bytes):
    shared_text = generate_text("edge", 100)
    rows = make_edge_case_documents() + [
        (n, f"<{shared_text[n : 2 * n]}>") for n in (199, 200, 201)
    ]
    rows += [
        (300 + n, f"{generate_text(n, 40)}{shared_text}{generate_text(-n, 40)}")
        for n in range(1, 30)
    ]
    rows += [(400, "x" * 200), (401, "y" * 201), (402, "q" * 150), (403, "q" * 150)]
    result = remove_repeated_strings(documents(spark, rows), shard_bytes=shard_bytes)
    assert_same_rows(result, brute_force.without_repeated_strings(rows, 200))


@pytest.mark.usefixtures("small_batches")
def test_suffix_dedup_matches_brute_force_on_two_letter_alphabet(spark):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(120)))) for n in range(80)]
    result = remove_repeated_strings(documents(spark, rows), length=16, shard_bytes=500)
    assert_same_rows(result, brute_force.without_repeated_strings(rows, 16))


def test_suffix_dedup_query_matches_brute_force(spark, sample_dir):
    reference_rows = brute_force.without_repeated_strings(
        read_documents(sample_dir), 200
    )
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(deduped).hexdigest())
        for doc_id, deduped, n_bytes, n_removed, spans in reference_rows
    ]
    assert_rows_equal(queries.suffix_dedup(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("operator", "untouched"),
    [
        (exact_dedup.duplicate_groups, "kept"),
        (near_dedup.near_duplicate_groups, "kept"),
        (remove_repeated_passages, "n_removed = 0"),
        (remove_repeated_strings, "n_removed = 0"),
    ],
)
@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short"), (3, generate_text(3, 80))]]
)
def test_input_without_duplicates_is_unchanged(spark, operator, untouched, rows):
    result = operator(documents(spark, rows))
    assert_rows_equal(
        result.select("doc_id", F.expr(untouched)), [(i, True) for i, _ in rows]
    )
