"""Builders for small test corpora. All text, PII and data quality issues are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tiffin.operators.rows import create_small_dataframe

Document = tuple[int | None, str | None]

SYLLABLES_BY_LANGUAGE = {
    "aa": "ka lo mi nu pe ra so ti".split(),
    "bb": "brz dek gwy ich öst quo vej zha".split(),
}

# Special casing, non-Latin scripts, a combining accent, ZWJ emoji, controls and Unicode whitespace.
UNICODE_SAMPLE = "İ ΑΣ ǅ ß ﬁ 中文字 ١٢٣ e\u0301 👩\u200d👧 \x00\x1c\x85\xa0\u2028"

# Column names the operators use themselves, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = """
    key_id key_hash row rank salt digest content kept keep_id node position wanted repeated spans
    score margin rejected passages n_words n_tokens token_ids toxic fold
""".split()


def generate_text(seed: object, n_words: int, language: str = "aa") -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(str(seed))
    word_syllables = (
        rng.choices(SYLLABLES_BY_LANGUAGE[language], k=rng.randint(1, 4))
        for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def edited(text: str, seed: object, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced by new ones."""
    words = text.split()
    for pos in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Build rows covering nulls, blanks, ties, duplicates, periodic and long text, and Unicode."""
    passage = generate_text("passage", 70)
    body = generate_text("body", 120)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "ONE"),
        (6, "two Words"),
        (7, body),
        (7, body),
        (7, f"{generate_text(7, 30)} {passage}"),
        (7, f"{passage}\n{generate_text(8, 30)}"),
        (8, body.upper()),
        (9, body.replace(" ", "\n")),
        (10, edited(body, 1, 1)),
        (None, f"{passage} {generate_text(9, 60)}"),
        (None, body),
        (None, None),
        (0, f"{generate_text(9, 60)} tail"),
        (-(2**63), generate_text("lowest", 55)),
        (2**63 - 1, generate_text("lowest", 55) + " " + passage),
        (11, f"É {UNICODE_SAMPLE}" * 12),
        (12, f"é {UNICODE_SAMPLE}" * 12),
        (13, "a" * 5000),
        (14, "ab " * 1500),
        (15, "ab " * 60),
        (16, f"{generate_text('long', 30_000)} {passage}"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a three-partition DataFrame of `doc_id`, `text`, extra and conflicting columns."""
    df = create_small_dataframe(
        spark,
        rows,
        ", ".join(filter(None, ["doc_id bigint, text string", extra_schema])),
    )
    return df.repartition(3).selectExpr(
        "*", *(f"'x' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def read_documents(data_dir: str) -> list[Document]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
