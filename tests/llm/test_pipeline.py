"""Test that every corpus pipeline stage is applied and that valid documents are preserved."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import documents, edited, generate_text
from tests.support.compare import assert_rows_equal
from tiffin.llm.corpus import resolve_tokenizer_path
from tiffin.llm.queries import BPE_FILE
from tiffin.operators.rows import create_small_dataframe

BENCHMARK_ITEM = generate_text("item", 30)

RETAINED_DOCUMENTS = [
    *(
        (n, generate_text(n, 200, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 20)
    ),
    (102, generate_text("copied", 200).upper(), "aa"),
    (110, generate_text("edited", 200), None),
    (None, generate_text("unnumbered", 20_000, "bb"), "bb"),
]
DROPPED_DOCUMENTS = [
    RETAINED_DOCUMENTS[0],
    (100, None, "aa"),
    (101, generate_text("copied", 200), "aa"),
    (111, edited(generate_text("edited", 200), 1, 2), "aa"),
    (
        120,
        f"{generate_text('before', 90)} {BENCHMARK_ITEM} {generate_text('after', 90)}",
        "aa",
    ),
    (130, "1 2 3", None),
]


@pytest.mark.parametrize(
    ("kept", "dropped"), [(RETAINED_DOCUMENTS, DROPPED_DOCUMENTS), ([], [])]
)
def test_only_clean_unique_documents_are_encoded(spark, tmp_path, kept, dropped):
    docs = documents(spark, kept + dropped, "lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = create_small_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BPE_FILE))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert_rows_equal(
        result.select("doc_id", "lang", "token_ids", "key_id"),
        [
            (doc_id, lang, reference_tokenizer.encode(text).ids, "x")
            for doc_id, text, lang in kept
        ],
    )
