from __future__ import annotations

from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    assert_leading_columns_match_sql,
    get_final_plan,
    generate_words,
)
from tillhouse.llm import queries
from tillhouse.llm.quality import (
    filter_by_quality,
    quality_report,
    compute_repeat_lengths,
)
from tillhouse.plain_sql import statement


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=50))
def test_repeat_lengths_match_brute_force(tokens):
    suffixes = [[*tokens, 9][i:] for i in range(len(tokens) + 1)]
    expected = [
        max(
            (
                len(commonprefix([suffix, other]))
                for other in suffixes
                if other != suffix
            ),
            default=0,
        )
        for suffix in suffixes
    ]
    assert list(compute_repeat_lengths(np.array([*tokens, 9]))) == expected


def test_repeat_fraction_and_longest_repeat_each_reject_documents_passing_base_rules(
    frame,
):
    passage = [f"w{n:04}" for n in range(24)]
    long_passage = generate_words(1, 201)
    filler = [f"f{n:04}" for n in range(72)]
    texts = [
        passage + filler + passage,
        passage + filler[:60] + passage,
        long_passage + generate_words(2, 2000) + long_passage,
        long_passage[1:] + generate_words(2, 2000) + long_passage[1:],
    ]
    documents = frame(
        [(n, " ".join(words)) for n, words in enumerate(texts)], DOCUMENT_SCHEMA
    )
    reports = [row[0] for row in documents.select(quality_report("text")).collect()]
    assert not any(report.base_failed for report in reports)
    assert [report.kept for report in reports] == [True, False, False, True]
    assert [report.longest_repeat for report in reports] == [24, 24, 201, 200]
    assert reports[0].repeat_fraction == 0.4
    assert [tuple(span) for span in reports[0].repeat_spans] == [(0, 24), (96, 120)]


def test_filter_preserves_duplicate_rows_and_all_columns(frame):
    valid_row = (None, " ".join(generate_words(3, 50)), "mine")
    rows = [
        valid_row,
        valid_row,
        (1, " ".join(generate_words(3, 49)), None),
        (2, None, "x"),
    ]
    documents = frame(rows, f"{DOCUMENT_SCHEMA}, kept string")
    assert [tuple(row) for row in filter_by_quality(documents).collect()] == [
        valid_row,
        valid_row,
    ]
    assert filter_by_quality(documents.limit(0)).count() == 0


def test_query_matches_reference_sql(spark, frame, generated_dir, tmp_path):
    texts = [*EDGE_CASE_TEXTS * 2, "a b\na b\n\n\n a b\n", "la " * 50_000]
    texts.append(" ".join(generate_words(4, 200_000)))
    frame(list(enumerate(texts)), DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for data_dir in (generated_dir, str(tmp_path)):
        result = queries.document_quality(spark, data_dir)
        assert_leading_columns_match_sql(
            result, statement("llm/document_quality"), data_dir, "documents"
        )
    assert (
        "Exchange" not in get_final_plan(result)
        and get_final_plan(result).count("ArrowEvalPython") == 1
    )


def test_retains_documents_labelled_high_quality(spark, generated_dir):
    high_quality_df = queries.read_table(spark, generated_dir, "labels").filter(
        "quality = 1"
    )
    scored_df = queries.document_quality(spark, generated_dir).join(
        high_quality_df, "doc_id"
    )
    assert (
        scored_df.filter("NOT base_failed").selectExpr("avg(int(kept))").first()[0]
        > 0.99
    )
