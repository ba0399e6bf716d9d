"""Test BPE against the `tokenizers` library and token counts against a reference dynamic program."""

import hashlib
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_documents,
)
from tests.support.compare import assert_rows_equal, collect_rows
from tiffin.llm import bpe, queries, texts, token_counts
from tiffin.llm.bpe_model import BpeModel
from tiffin.llm.corpus import resolve_tokenizer_path
from tiffin.llm.token_counts import SHARED_DEPTH, SPACE, UnigramModel
from tiffin.llm.transducer import Transducer, compile_transducer


@pytest.fixture(scope="module")
def model() -> BpeModel:
    return BpeModel.load(resolve_tokenizer_path(queries.BPE_FILE))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(queries.BPE_FILE))


def load_transducer(path, lexicon) -> Transducer:
    path.write_bytes(compile_transducer(lexicon))
    return Transducer(str(path))


def test_transducer_accepts_exactly_the_lexicon_words(tmp_path):
    rng = random.Random(0)
    words = sorted({word.encode() for word in generate_text(0, 3000).split()})
    lexicon = {word: rng.choices(range(4), k=rng.randint(1, 4)) for word in words[::2]}
    transducer = load_transducer(tmp_path / "lexicon", lexicon)
    ids, word_indices = transducer.translate(*texts.as_bytes(pa.array(words)))
    actual = [ids[word_indices == i].tolist() for i in range(len(words))]
    assert actual == [lexicon.get(word, []) for word in words]


def test_words_with_common_suffix_share_states(tmp_path):
    lexicon = {
        bytes([first_byte]) + b"ing": [first_byte, 1000] for first_byte in b"bdkmprsw"
    }
    # The start state, one state before each of i, n, g and end-of-word, and the final state.
    assert load_transducer(tmp_path / "lexicon", lexicon).state_count == 6


@pytest.mark.parametrize("lexicon_size", [0, 500])
def test_bpe_round_trip_matches_library_on_edge_cases(
    spark, model, library, lexicon_size
):
    rng = random.Random(1)
    characters = [
        chr(c)
        for c in (*range(0x3100), *range(0xA000, 0xD800), *range(0xF900, 0x1FB00))
    ]
    extra_texts = [
        "It's they'LL 'twas !'s 12.5%<|endoftext|>x <|EndOfText|> <|startoftext|>́<|endoftext",
        " ".join(f"a{c}B {c}'s 1{c}." for c in characters[:0x300]),
        "".join(rng.choices(characters, k=20_000)),
        generate_text(2, 2000).replace(" ", ""),
        "=" * 301,
    ]
    docs = documents(spark, make_edge_case_documents() + list(enumerate(extra_texts)))
    encoded = bpe.encode(docs, bpe.compile_lexicon(docs, model, lexicon_size))
    rows = collect_rows(
        encoded.select("text", "token_ids", "n_tokens", bpe.decode("token_ids", model))
    )
    assert len(rows) == docs.count() and encoded.columns == docs.columns
    for text, ids, n_tokens, decoded in rows:
        assert ids == library.encode(
            text or "", add_special_tokens=False
        ).ids and n_tokens == len(ids)
        assert decoded == library.decode(ids, skip_special_tokens=False)


def test_bpe_query_matches_library(spark, sample_dir, library):
    expected = []
    for doc_id, text in read_documents(sample_dir):
        ids = library.encode(text or "", add_special_tokens=False).ids
        contents = (
            np.array(ids, "<u4"),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    result = queries.bpe_round_trip(spark, sample_dir)
    assert (
        result._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")
        == 1
    )
    assert_rows_equal(result, expected)


def test_word_counts_aggregate_across_partitions(spark, model):
    docs = documents(spark, [(n, "It's IT, it" if n % 2 else None) for n in range(10)])
    assert_rows_equal(bpe.word_counts(docs, model), [("it", 15), ("'s", 5), (",", 5)])


def test_decode_skips_invalid_token_ids(spark, model):
    ids_df = spark.createDataFrame(
        zip([None, [], [None, 0, 10**6, -1, 49407]]), "ids array<int>"
    )
    assert_rows_equal(
        ids_df.select(bpe.decode("ids", model)), [("",), ("",), ("! <|endoftext|>",)]
    )


def test_load_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        BpeModel.load(resolve_tokenizer_path("byte_bpe_50k.json"))


def test_token_counts_match_reference_dynamic_program(spark):
    piece_scores = token_counts.read_piece_scores(
        resolve_tokenizer_path(queries.UNIGRAM_FILE)
    )
    unigram_model = UnigramModel.from_scores(piece_scores)
    score_word = cache(
        lambda word: brute_force.unigram_forward(
            word, piece_scores, unigram_model.byte_score
        )
    )

    def compute_totals(text: str | None) -> list:
        pretokens = [SPACE + word for word in text.split(" ")] if text else []
        return [
            sum(column) for column in zip((0, 0.0, 0.0), *map(score_word, pretokens))
        ]

    result = token_counts.count_tokens(
        documents(spark, make_edge_case_documents()), unigram_model
    )
    assert_rows_equal(
        result.select("doc_id", "text", *token_counts.ForwardScores._fields),
        [
            (doc_id, text, *compute_totals(text))
            for doc_id, text in make_edge_case_documents()
        ],
    )


def test_long_pretoken_is_segmented_as_one_sequence():
    piece_scores = {
        SPACE: -2.0,
        "a": -3.1,
        "b": -2.7,
        "ab": -3.3,
        "aaa": -2.2,
        "bab": -4.9,
    }
    unigram_model = UnigramModel.from_scores(piece_scores)
    rng = random.Random(0)
    sizes = [*range(SHARED_DEPTH - 3, SHARED_DEPTH + 3), 40_000]
    words = ["a" * 3000, *("".join(rng.choices("aaabbé", k=size)) for size in sizes)]
    pretokens = [SPACE + word for word in words]

    actual = token_counts.score_pretokens(pa.array(pretokens), unigram_model)
    expected = [
        brute_force.unigram_forward(pretoken, piece_scores, unigram_model.byte_score)
        for pretoken in pretokens
    ]
    assert actual.n_tokens[0] == 1001
    np.testing.assert_allclose(np.column_stack(actual), expected, rtol=1e-12)


def test_aggregates_token_counts_with_custom_vocabulary(spark):
    unigram_model = UnigramModel.from_scores(
        {SPACE: -3, "a": -3, "b": -3, f"{SPACE}a": -4, "ab": -2}
    )
    docs = documents(
        spark, [(1, "ab a", "x"), (2, "é", "x"), (3, None, None)], "source string"
    )
    assert_rows_equal(
        token_counts.aggregate_token_counts(docs, unigram_model, "source"),
        [("x", 2, 6), (None, 1, 0)],
    )


def test_token_counts_approximate_sentencepiece(spark, sample_dir):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.UNIGRAM_FILE)
    )
    expected = sum(
        len(reference_tokenizer.encode(text or ""))
        for _, text in read_documents(sample_dir)
    )
    total = queries.token_counts(spark, sample_dir).agg(F.sum("n_tokens")).first()[0]
    assert total == pytest.approx(expected, rel=0.05)


def test_empty_input_produces_no_tokens(spark, model):
    empty_docs = documents(spark, [])
    assert not collect_rows(
        bpe.encode(empty_docs, bpe.compile_lexicon(empty_docs, model))
    )
    assert not collect_rows(
        token_counts.count_tokens(empty_docs, UnigramModel.from_scores({"a": -1}))
    )
