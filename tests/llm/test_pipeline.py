from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.building import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_df,
    with_conflicting_columns,
)
from tillstar.llm import settings
from tillstar.llm.storage import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(100, 30)


@pytest.fixture
def tables(spark, configure, tmp_path):
    configure({settings.PSEUDONYM_KEY_CONF: "key made up for the test"})
    benchmark_df = make_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def make_corpus_df(spark, rows):
    corpus_rows = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in rows
    ]
    return make_df(spark, corpus_rows, DOCUMENTS_SCHEMA)


def test_each_stage_consumes_previous_stage_output(spark, tables, library):
    # The card number is synthetic test data.
    card_number = "4111111111111111"
    shared_text = generate_text(1, 3000)
    texts = {
        1: "Too short.",
        2: f"{shared_text} Extra.",
        3: shared_text,
        4: f"{generate_text(2, 200)} {BENCHMARK_ITEM} {generate_text(3, 200)}",
        5: f"Home | News | Contact\n{generate_text(4, 50)}",
        6: generate_text(4, 50),
        7: f"{generate_text(5, 50)} Pay with {card_number} today.",
    }
    make_corpus_df(spark, texts.items()).write.parquet(f"{tables}/documents.parquet")
    rows = corpus_pipeline.run(spark, tables).collect()
    decoded = {row.doc_id: library.decode(row.ids) for row in rows}
    assert sorted(decoded) == [2, 5, 7]
    assert (decoded[2], decoded[5]) == (texts[2], texts[6])
    assert card_number not in decoded[7] and len(decoded[7]) == len(texts[7])
    assert all(row.round_trips and row.n_tokens == len(row.ids) for row in rows)


VALID_ROWS = [
    (None, generate_text(1, 50)),
    (51, generate_text(3, 30_000)),
    *[(50, generate_text(2, 50))] * 2,
]
EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS), *VALID_ROWS]
FILTER_STAGES = [stage for _, stage in corpus_pipeline.STAGES[:-1]]
# The first four texts contain no words, and the last row duplicates the previous one.
EXPECTED_ROWS_BY_STAGE = [
    VALID_ROWS,
    [EDGE_CASE_ROWS[0], *EDGE_CASE_ROWS[4:-1]],
    EDGE_CASE_ROWS,
    EDGE_CASE_ROWS,
]


@pytest.mark.parametrize(
    ("stage", "rows"), list(zip(FILTER_STAGES, EXPECTED_ROWS_BY_STAGE, strict=True))
)
def test_filter_stages_handle_edge_cases(spark, tables, stage, rows):
    input_df = materialize(
        with_conflicting_columns(make_corpus_df(spark, EDGE_CASE_ROWS))
    )
    result_df = materialize(stage(spark, input_df, tables))
    assert result_df.dtypes == input_df.dtypes
    assert to_multiset(result_df) == to_multiset(
        with_conflicting_columns(make_corpus_df(spark, rows))
    )


def test_encode_stage_handles_edge_cases(spark, tables, library):
    input_df = materialize(
        with_conflicting_columns(make_corpus_df(spark, EDGE_CASE_ROWS))
    )
    result = materialize(corpus_pipeline.encode(spark, input_df, tables)).collect()
    expected_ids = library.encode(
        [text or "" for _, text in EDGE_CASE_ROWS], add_bos=True, add_eos=True
    )
    expected = (
        (doc_id, *token_ids)
        for (doc_id, _), token_ids in zip(EDGE_CASE_ROWS, expected_ids)
    )
    assert Counter((row.doc_id, *row.ids) for row in result) == Counter(expected)


def test_cli_requires_pseudonym_key(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        corpus_pipeline.main([str(tmp_path), str(tmp_path / "out")])
    assert settings.PSEUDONYM_KEY_CONF in capsys.readouterr().err
    assert list(tmp_path.iterdir()) == []


def test_empty_corpus(spark, tables):
    make_corpus_df(spark, []).write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).collect() == []
