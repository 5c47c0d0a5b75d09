from __future__ import annotations

import random

import pytest

from tests.llm.helpers import (
    DOCUMENT_SCHEMA,
    WORD_PATTERN,
    apply_random_edits,
    find_component_roots,
    generate_words,
    similar,
)
from tillhouse.llm import queries
from tillhouse.llm.jaccard_join import choose_size_threshold, group_similar_documents
from tillhouse.llm.union_find import union_find
from tillhouse.llm.workspace import Workspace


def shingles(text: str) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall(text.encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def expected_groups(rows: list[tuple[int, str]]) -> list[tuple[int, int, int]]:
    ids, texts = zip(*sorted(rows))
    shingle_sets = [shingles(text) for text in texts]
    roots = find_component_roots(
        shingle_sets, lambda a, b: not a.isdisjoint(b) and similar(a, b)
    )
    return [
        (doc_id, len(shingle_set), ids[root])
        for doc_id, shingle_set, root in zip(ids, shingle_sets, roots)
    ]


@pytest.mark.parametrize(
    "boundary", [2, 20, 1000], ids=["all large", "mixed", "all small"]
)
def test_matches_brute_force_for_any_size_threshold(frame, as_if_large, boundary):
    rng = random.Random(boundary)
    base_words = generate_words(1, 90)
    chain_words = generate_words(2, 300)
    texts = [
        apply_random_edits(base_words, seed, seed % 5)[: 90 - seed % 23]
        for seed in range(450)
    ]
    texts += [chain_words[i : i + 49] for i in range(0, 250, 5)]
    for seed in range(10, 130):
        words = generate_words(seed, rng.randint(1, 34))
        texts += [
            words[rng.randint(0, 3) : len(words) - rng.randint(0, 3)] for _ in range(4)
        ]
    rng.shuffle(texts)
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    result = group_similar_documents(
        frame(rows, DOCUMENT_SCHEMA), boundary=boundary
    ).drop("text")
    assert sorted(result.collect()) == expected_groups(rows)


def test_edge_cases(frame):
    long_text = generate_words(3, 60_004)
    cases = [
        (1, None, 0, 1),
        (2, None, 0, 2),
        (3, "", 0, 3),
        (4, " \n", 0, 4),
        (5, "Two\tWORDS ", 1, 5),
        (6, "two words", 1, 5),
        (6, "two words", 1, 5),
        (6, "two words more", 1, 6),
        (None, "two words", 1, 5),
        (None, "unnamed", 1, None),
        (7, "É", 1, 7),
        (8, "é", 1, 8),
        (9, "a a a a a a a a", 1, 9),
        (10, "a a a a a", 1, 9),
        (12, " ".join(long_text), 60_000, 11),
        (11, " ".join(long_text[12_000:]), 48_000, 11),
        (13, " ".join(long_text[:-12_001]), 47_999, 13),
    ]
    rows = [(*case[:2], n, "x") for n, case in enumerate(cases)]
    documents = frame(rows, f"{DOCUMENT_SCHEMA}, key int, component_id string")
    result = group_similar_documents(documents).orderBy("key")
    assert (
        result.select("doc_id", "text", "n_shingles", "component_id").collect() == cases
    )


def test_empty_input(frame):
    assert group_similar_documents(frame([], DOCUMENT_SCHEMA)).count() == 0


@pytest.mark.parametrize("frequency, boundary", [(2, 2), (100_000, 64)])
def test_long_posting_lists_raise_size_threshold(frame, frequency, boundary):
    rows = [(1, 50, frequency)] * 12 + [(2, 5000, 2)] * 1000
    assert (
        choose_size_threshold(frame(rows, "node long, size long, frequency long"))
        == boundary
    )


def test_union_find_resolves_shuffled_chains_to_min_node(spark, frame):
    nodes = random.Random(0).sample(range(10_000), 200)
    chains = nodes[:150], nodes[150:]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    with Workspace(spark) as workspace:
        roots = union_find(
            workspace, frame([*edges, edges[0], (-1, -1)], "a long, b long")
        ).collect()
    assert sorted(roots) == sorted(
        (node, min(chain)) for chain in chains for node in chain
    )


def test_query_matches_brute_force(spark, generated_dir):
    rows = (
        queries.read_table(spark, generated_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = queries.similar_document_groups(spark, generated_dir)
    assert sorted(result.collect()) == expected_groups(rows)
