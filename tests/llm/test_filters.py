"""Test language identification, toxicity scoring, PII detection and benchmark decontamination.

All names, addresses, account numbers, credentials and insults here are synthetic test data.
"""

import hashlib
import random

import pandas as pd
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
from tiffin.llm import decontamination, language_id, pii, queries, toxicity
from tiffin.llm.corpus import read_table
from tiffin.operators.rows import create_small_dataframe

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market and buys {3} pears. If {4} takes {5} pears from {0}, "
    "how many pears does {0} carry over the {1} {2} back home?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Alice", 3, "miles", 12, "Bob", 5)


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    ground_truth = pd.read_parquet(f"{sample_dir}/documents.parquet")
    result = (
        queries.language_id(spark, sample_dir)
        .toPandas()
        .merge(ground_truth, on="doc_id")
    )
    held_out = result[result.held_out]
    assert len(result) == len(ground_truth) and result.score.between(0, 1).all()
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() >= 0.97 and held_out.rejected.mean() <= 0.02


def test_language_id_rejects_unidentifiable_text(spark):
    examples = [
        (n, generate_text(n, 200, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 40)
    ]
    examples += [(None, None, "cc"), (1, generate_text(1, 50), None), (2, "123", "dd")]
    dictionaries = language_id.learn_dictionaries(
        documents(spark, examples, "lang string")
    )
    assert set(dictionaries) == {"aa", "bb"}

    rows = [
        (1, generate_text("x", 40).upper(), "aa", False),
        (None, generate_text("y", 30_000, "bb"), "bb", False),
        (3, f"{generate_text('z', 900)} {generate_text('z', 9000, 'bb')}", "bb", False),
        (4, "это совсем другой язык и другие буквы", "aa", True),
        (5, "12 + 34 = 46 !!!", "und", True),
        (6, None, "und", True),
        (6, None, "und", True),
        (7, "", "und", True),
    ]
    docs = documents(spark, [row[:2] for row in rows])
    predictions = language_id.identify_language(docs, dictionaries)
    assert_rows_equal(
        predictions.select("doc_id", "text", "lang_pred", "rejected"), rows
    )
    filtered_docs = language_id.drop_unidentified(docs, dictionaries)
    assert_rows_equal(
        filtered_docs, collect_rows(docs.where("doc_id IS NULL OR doc_id <= 3"))
    )


def test_language_is_undetermined_without_training_data(spark):
    dictionaries = language_id.learn_dictionaries(documents(spark, [], "lang string"))
    predictions = language_id.identify_language(
        documents(spark, make_edge_case_documents()), dictionaries
    )
    assert_rows_equal(
        predictions.select("lang_pred", "score", "rejected").distinct(),
        [("und", 0, True)],
    )


def test_find_maximal_segments_matches_brute_force():
    rng = random.Random(0)
    for _ in range(200):
        scores = [
            rng.uniform(0.1, 3) if rng.random() < 0.3 else -0.7 for _ in range(30)
        ]
        hits = [pos for pos, score in enumerate(scores) if score > 0]
        actual = toxicity.find_maximal_segments(
            hits, [scores[hit] for hit in hits], -0.7
        )
        assert actual == [
            pytest.approx(segment) for segment in brute_force.maximal_segments(scores)
        ]


def test_detects_held_out_toxic_documents(spark, large_dir):
    labels = pd.read_parquet(f"{large_dir}/labels.parquet")
    result = queries.toxicity_scores(spark, large_dir).toPandas()
    held_out = result[result.held_out].merge(labels, on="doc_id")
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.7)).all()
    )
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.85
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.01


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    id_hash = F.crc32(F.col("doc_id").cast("string"))
    lang = F.when(id_hash % 5 == 0, "xx").otherwise(F.col("lang"))
    toxic = F.when(id_hash % 3 == 1, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    for name, overrides in (
        ("documents", {"lang": lang}),
        ("labels", {"toxic": toxic}),
    ):
        df = read_table(spark, sample_dir, name).withColumns(overrides)
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (queries.language_id, queries.toxicity_scores):
        assert_rows_equal(
            query(spark, str(tmp_path)), collect_rows(query(spark, sample_dir))
        )


def test_toxicity_training_ignores_rare_words_regardless_of_length(spark):
    examples = [(n, generate_text(n, 80), 0) for n in range(300)]
    for n in range(300, 340):
        rare_words = "fen fennelwort" if n < 303 else ""
        examples.append((n, f"{generate_text(n, 80)} grobwit {rare_words}", 1))
    train_df = spark.createDataFrame(examples, "doc_id bigint, text string, toxic int")
    log_odds = toxicity.train(train_df, train_df).words.log_odds
    assert "grobwit" in log_odds and not [
        word for word in log_odds if word.startswith("fen")
    ]


def test_locates_toxic_passages_despite_duplicate_training_examples(spark):
    insult = "grobwit snarlpox dunderfop"
    examples = [(n, generate_text(n, 80)) for n in range(300)]
    examples += [
        (n, f"{generate_text(n, 40)} {insult} {generate_text(-n, 40)}")
        for n in range(300, 360)
    ]
    duplicate_text = f"{generate_text('copied', 300)} {insult} harmless teapot garden"
    examples += [(n, edited(duplicate_text, n, n % 2)) for n in range(360, 460)]
    label_rows = [(n, int(n >= 300)) for n, _ in examples] + [
        (None, 1),
        (5, None),
        (300, 0),
    ]
    labels = create_small_dataframe(spark, label_rows, "doc_id bigint, toxic int")
    model = toxicity.train(
        documents(spark, examples + make_edge_case_documents()[:4]), labels
    )

    toxic_text = f"é👩 {insult.upper()}, {generate_text('between', 3000)} “{insult}”"
    rows = [
        (1000, toxic_text),
        (1001, f"{generate_text('new', 60)} harmless teapot garden"),
        *make_edge_case_documents(),
    ]
    scored = toxicity.score_toxicity(documents(spark, rows), model).collect()
    (toxic_row,) = (row for row in scored if row.score >= 0.5)
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert [toxic_text[p.start : p.end].lower() for p in toxic_row.passages] == [
        insult,
        insult,
    ]


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(4, 0), (6, 0)], 0.25)])
def test_toxicity_score_is_constant_when_a_class_is_missing(spark, marks, score):
    docs = documents(spark, make_edge_case_documents())
    model = toxicity.train(
        docs, create_small_dataframe(spark, marks, "doc_id bigint, toxic int")
    )
    scores = toxicity.score_toxicity(docs, model).select(F.round("score", 3)).distinct()
    assert_rows_equal(scores, [(score,)])
    assert not collect_rows(toxicity.score_toxicity(documents(spark, []), model))


def test_anchor_expansion_matches_base_patterns():
    rng = random.Random(0)
    parts = [*"0159..  --++()@@_%éaZ\n", "255", "256", "1.2."]
    parts += ["4111 1111", "11111111", "a@b.c", "+1 "]
    cases = ["".join(rng.choices(parts, k=40)) for _ in range(5000)]
    cases += [
        "0" * 5000 + ".1.1.1",
        "1" * 5000 + ".1.1.1",
        "a@b.c@d.e.",
        "1.2.3.4.5.6.7.8",
    ]
    scanner = pii.Scanner()
    seen_kinds = set()
    for text in cases:
        spans = scanner.scan(brute_force.ascii_lower(text))
        base_spans = [span for span in spans if span[0] in pii.BASE_PII_KINDS]
        assert base_spans == brute_force.find_base_pii_spans(text), text
        seen_kinds |= {kind for kind, _, _ in base_spans}
    assert seen_kinds == set(pii.BASE_PII_KINDS)


def test_masks_pii_detected_by_context_cues_and_schemes(spark):
    expected_by_text = {
        "É Ada@Example.test or ada [at] example [dot] test": "É <email> or <spelled_email>",
        "IBAN: GB82 WEST 1234 5698 7654 32 and so on": "IBAN: <iban> and so on",
        "Account no. 12-345678, SSN 000-12-3456": "Account no. <account>, SSN <ssn>",
        "ftp://ada:made-up@example.test/x": "ftp://<url_credentials>/x",
        "Call tel:555-0100": "Call tel:<local_phone>",
        'api_key = "not-a-real-key" at 2001:db8::1.': 'api_key = "<secret>" at <ipv6>.',
        "She lives at 12b Old Mill Road.": "She lives at <street_address>.",
    }
    clean_texts = [
        "IBAN GB00 WEST 1234 5698 7654 32 has wrong check digits.",
        "The hotel 1234567 road map takes account of a token gesture at 12:30:45 in std::dec.",
        "See https://example.test:8080/a for the 2 wide roads.",
    ]
    expected_by_text |= {text: text for text in clean_texts} | {None: ""}
    result = pii.mask_pii(documents(spark, enumerate(expected_by_text)))
    assert_rows_equal(
        result.select("doc_id", "text"), enumerate(expected_by_text.values())
    )


def test_detects_no_pii_in_edge_case_documents(spark):
    for rows in ([], make_edge_case_documents()):
        result = pii.detect_pii(documents(spark, rows))
        assert_rows_equal(
            result.select("doc_id", F.size("spans")), [(i, 0) for i, _ in rows]
        )


def test_personal_data_query_matches_base_patterns(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for doc_id, text in read_documents(sample_dir):
        spans = brute_force.find_base_pii_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        row = rows_by_id.pop(doc_id)
        assert row[1:5] == tuple(
            sum(s[0] == kind for s in spans) for kind in pii.BASE_PII_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not rows_by_id


def test_detects_reparameterised_questions_unless_slots_are_inconsistent(spark):
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, "who painted the lonely harbour"),
        (3, "why not"),
        (4, None),
    ]
    items += [(5, " , ".join(map(str, range(20))))]
    benchmark = create_small_dataframe(spark, items, "item_id bigint, text string")
    variant = QUESTION_TEMPLATE.format(
        "Mary Ann", 2.5, "km", "twenty-one", "Kofi", "1,000"
    )
    inconsistent = variant.replace("does Mary Ann", "does Li").replace(
        "the 2.5", "the 9"
    )
    cases = [
        (BENCHMARK_ITEM, [1], False),
        (BENCHMARK_ITEM.upper().replace(" ", "\n"), [1], False),
        (variant, [1], True),
        (inconsistent, [], False),
        (" ".join(BENCHMARK_ITEM.split()[5:18]), [1], False),
        (" ".join(BENCHMARK_ITEM.split()[5:17]), [], False),
        (f"Who painted the lonely harbour? Why not. {BENCHMARK_ITEM}", [1, 2], False),
        ("why not " + " , ".join(map(str, range(50, 90))), [], False),
    ]
    rows = [
        (n, f"{generate_text(n, 30)} {case[0]} {generate_text(-n, 30)}")
        for n, case in enumerate(cases, 100)
    ]
    rows += [(None, BENCHMARK_ITEM), (None, BENCHMARK_ITEM)]
    expected = [
        (n, bool(ids), ids, is_variant)
        for n, (_, ids, is_variant) in enumerate(cases, 100)
    ]
    expected += [(None, True, [1], False)] * 2 + [
        (i, False, [], False) for i, _ in make_edge_case_documents()
    ]

    docs = documents(spark, rows + make_edge_case_documents())
    assert_rows_equal(
        decontamination.score_contamination(docs, benchmark).drop("overlap"), expected
    )
    clean_docs = decontamination.drop_contaminated(docs, benchmark)
    assert clean_docs.dtypes == docs.dtypes
    assert_rows_equal(
        clean_docs.select("doc_id"),
        [(i,) for i, contaminated, _, _ in expected if not contaminated],
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, BENCHMARK_ITEM)]), ([(1, BENCHMARK_ITEM)], [])]
)
def test_no_contamination_when_corpus_or_benchmark_is_empty(spark, rows, items):
    benchmark = create_small_dataframe(spark, items, "item_id bigint, text string")
    result = decontamination.score_contamination(documents(spark, rows), benchmark)
    assert_rows_equal(
        result.select("doc_id", "contaminated"), [(i, False) for i, _ in rows]
    )


def test_decontamination_query_flags_all_verbatim_matches_and_few_others(
    spark, sample_dir
):
    items = pd.read_parquet(f"{sample_dir}/benchmark.parquet").text.dropna().tolist()
    rows = read_documents(sample_dir)
    verbatim_ids = {
        doc_id for doc_id, text in rows if any(item in (text or "") for item in items)
    }
    result = queries.decontamination(spark, sample_dir).toPandas()
    flagged_ids = set(result.doc_id[result.contaminated])
    assert len(result) == len(rows) and verbatim_ids
    assert verbatim_ids <= flagged_ids and len(flagged_ids) <= 1.2 * len(verbatim_ids)
