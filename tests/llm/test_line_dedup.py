from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    find_component_roots,
    generate_words,
    similar,
)
from tillhouse.llm import queries
from tillhouse.llm.line_dedup import (
    LineSimilarity,
    compute_band_buckets,
    drop_similar_lines,
)


def shingles(line: str) -> set[str]:
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def expected_texts(texts: list[str]) -> list[str]:
    doc_lines = [(n, line) for n, text in enumerate(texts) for line in text.split("\n")]
    roots = find_component_roots([shingles(line) for _, line in doc_lines], similar)
    retained = [
        entry
        for i, entry in enumerate(doc_lines)
        if roots[i] == i or not entry[1].strip()
    ]
    return [
        "\n".join(line for doc_id, line in retained if doc_id == n)
        for n in range(len(texts))
    ]


def test_matches_brute_force_on_large_clusters_and_chains(frame, as_if_large):
    base_words = generate_words(1, 50)
    chain_words = generate_words(2, 400)
    lines = [
        " ".join(apply_random_edits(base_words, seed, seed % 7)) for seed in range(500)
    ]
    lines += [" ".join(chain_words[i : i + 60]) for i in range(0, 300, 3)]
    lines += [" ".join(generate_words(seed, 12)) for seed in range(10, 60)]
    random.Random(0).shuffle(lines)
    texts = ["\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)]
    high_recall_config = LineSimilarity(bands=24, band_rows=3)
    result = drop_similar_lines(
        frame(list(enumerate(texts)), DOCUMENT_SCHEMA), high_recall_config
    )
    assert [row.text for row in sorted(result.collect())] == expected_texts(texts)


def test_edge_cases(frame):
    line = "".join(map(chr, range(0x1F600, 0x1F62F)))
    long_line = " ".join(generate_words(3, 20_000))
    at_threshold = line + "0123456789"
    below_threshold = "abcdefghijk" + line
    cases = [
        (None, f"{line}\nunnamed", "unnamed", 2, 1),
        (1, None, None, 0, 0),
        (2, "", "", 0, 0),
        (3, f"\n{line}\n \n{line}\nok\n", f"\n{line}\n \nok\n", 3, 1),
        (3, f"\n{line}\n \n{line}\nok\n", f"\n{line}\n \nok\n", 3, 1),
        (3, "same id", "same id", 1, 0),
        (
            4,
            f"{at_threshold}\n{below_threshold}\nok\nok.",
            f"{below_threshold}\nok.",
            4,
            2,
        ),
        (5, long_line, long_line, 1, 0),
        (6, f"{long_line}!", "", 1, 1),
    ]
    rows = [(*case[:2], n, "x", "y") for n, case in enumerate(cases)]
    documents = frame(
        rows, f"{DOCUMENT_SCHEMA}, found_0 int, line string, n_lines string"
    )
    result = drop_similar_lines(documents).orderBy("found_0")
    assert result.select(
        "doc_id", "line", "text", "n_lines", "n_dropped_lines"
    ).collect() == [(case[0], "x", *case[2:]) for case in cases]


def test_removes_near_duplicate_of_accented_line_with_non_latin1_character(frame):
    line = " ".join(generate_words(5, 40)).translate(
        str.maketrans("aeiou", "\xe4\xe9\xee\xf6\xfc")
    )
    result = drop_similar_lines(
        frame([(1, line), (2, f"{line}\u20ac")], DOCUMENT_SCHEMA)
    )
    assert [row.text for row in sorted(result.collect())] == [line, ""]


def test_empty_input(spark, frame):
    tables_before = spark.catalog.listTables()
    assert drop_similar_lines(frame([], DOCUMENT_SCHEMA)).count() == 0
    assert spark.catalog.listTables() == tables_before


@pytest.mark.parametrize("first_letter", [ord("a"), 0x430, 0x4E00, 0x1F600])
def test_lsh_bands_have_high_recall_at_threshold(frame, first_letter):
    lines = []
    translation_table = {ord("a") + n: first_letter + n for n in range(26)}
    for seed in range(3000):
        n_shingles = (10, 40, 130, 400)[seed % 4]
        line = " ".join(generate_words(seed, 120))[: n_shingles + 7].translate(
            translation_table
        )
        lines += [(2 * seed, line), (2 * seed + 1, line[n_shingles // 5 :])]
    buckets = compute_band_buckets(
        frame(lines, "node long, line string"), LineSimilarity()
    )
    collisions = (
        buckets.groupBy("bucket", F.expr("node div 2 AS pair"))
        .count()
        .filter("count = 2")
    )
    assert collisions.select("pair").distinct().count() >= 0.99 * 3000


def test_query_removes_duplicate_lines_and_reports_dropped_counts(spark, data_at):
    data_dir = data_at("0.001")
    input_texts = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = queries.documents_without_similar_lines(spark, data_dir).collect()
    output_lines = [
        line for row in result for line in row.text.split("\n") if line.strip()
    ]
    distinct_input_lines = {
        line for text in input_texts.values() for line in text.split("\n")
    }
    assert sorted(row.doc_id for row in result) == sorted(input_texts)
    assert (
        len(set(output_lines))
        == len(output_lines)
        == sum(row.n_lines - row.n_dropped_lines for row in result)
    )
    assert set(output_lines) < distinct_input_lines and len(output_lines) > 0.8 * len(
        distinct_input_lines
    )
