from __future__ import annotations

import corpus_pipeline
from tests.llm.helpers import generate_words

CORPUS_SCHEMA = (
    "doc_id long, text string, n_chars long, n_lines string, component_id string"
)


def wrap_words(words: list[str], width: int) -> str:
    return "\n".join(
        " ".join(words[i : i + width]) for i in range(0, len(words), width)
    )


def test_each_stage_transforms_documents_and_preserves_schema(spark, frame, tmp_path):
    base_words = generate_words(1, 120)
    multiline_text = wrap_words(generate_words(2, 80), 20)
    single_line_text = " ".join(generate_words(3, 60))
    texts = {
        1: wrap_words(base_words, 20),
        2: wrap_words(base_words, 20),
        3: wrap_words(base_words, 7),
        4: f"{multiline_text}\n{' '.join(base_words[:20])}!",
        # This password is fake.
        5: f"{single_line_text} password=not-a-real-password",
        6: "too short",
        7: "again and " * 100,
        8: None,
        None: " ".join(generate_words(4, 3000)),
    }
    rows = [
        (doc_id, text, None, "a", None)
        for doc_id, text in [*texts.items(), (5, texts[5])]
    ]
    docs, ids_by_stage = frame(rows, CORPUS_SCHEMA), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == frame([], CORPUS_SCHEMA).dtypes
        ids_by_stage.append([row.doc_id for row in docs.orderBy("doc_id").collect()])
    assert ids_by_stage == [
        [None, 1, 2, 3, 4, 5, 5],
        [None, 1, 3, 4, 5, 5],
        *[[None, 1, 4, 5]] * 2,
    ]
    expected = {
        None: texts[None],
        1: texts[1],
        4: multiline_text,
        5: f"{single_line_text} password=[SECRET]",
    }
    assert set(docs.collect()) == {
        (doc_id, text, len(text), "a", None) for doc_id, text in expected.items()
    }
    pieces = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == set(expected) and len(pieces) > len(
        expected
    )


def test_run_on_empty_input_returns_no_rows(spark, frame, tmp_path):
    frame([], CORPUS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
