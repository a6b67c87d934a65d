from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.llm import tokens
from riskloom.llm.queries import TOKENIZER
from riskloom.sources import files, scratch
from riskloom.sources.tables import write_parquet
from tests.llm.brute_force import replace_words, generate_text
from tests.support import collect_column, data_dir


def explode_pieces(sequences_df):
    return sequences_df.selectExpr("inline(pieces)")


def test_each_stage_removes_only_expected_content(spark, table, tmp_path, monkeypatch):
    article = generate_text("article", 200)
    benchmark_item = generate_text("item", 30)
    texts = [
        *(f"{generate_text(n, 80)}\nAccept all cookies" for n in range(12)),
        "404 — 1 2 3",
        None,
        "Accept all cookies",
        article,
        article,
        replace_words(article, 1, 2),
        f"{generate_text(99, 300)} {benchmark_item}",
    ]
    rows = [
        (n, text, "en", f"site{n}", len(text or "")) for n, text in enumerate(texts)
    ]
    docs = table(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint"
    )
    docs = write_parquet(docs, f"{tmp_path}/documents.parquet")
    write_parquet(
        table([(0, benchmark_item)], "item_id bigint, text string"),
        f"{tmp_path}/benchmark.parquet",
    )

    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = write_parquet(
            stage(spark, docs, str(tmp_path)), f"{tmp_path}/{name}"
        )
        assert output_df.dtypes == docs.dtypes
        dropped_ids[name], docs = (
            collect_column(
                docs.join(output_df, "doc_id", "left_anti"), "doc_id", "doc_id"
            ),
            output_df,
        )
    assert dropped_ids == {
        "language_id": [12, 13],
        "line_dedup": [14],
        "jaccard_join": [16, 17],
        "decontamination": [18],
    }
    assert collect_column(docs, "text", "doc_id") == [
        texts[0],
        *(generate_text(n, 80) for n in range(1, 12)),
        article,
    ]
    assert docs.filter("n_chars != length(text)").isEmpty()

    monkeypatch.setattr(scratch, "shared_folder", lambda spark: f"{tmp_path}/shared")
    assert collect_column(
        explode_pieces(corpus_pipeline.run(spark, str(tmp_path))), "doc_id", "doc_id"
    ) == [*range(12), 15]
    assert [
        name.partition("-")[0]
        for name in files.list_names(spark, f"{tmp_path}/shared/riskloom")
    ] == ["packing"]
    assert spark.read.parquet(f"{tmp_path}/documents.parquet").count() == len(texts)


@pytest.mark.parametrize(
    "stage", [pytest.param(stage, id=name) for name, stage in corpus_pipeline.STAGES]
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, awkward_docs, stage):
    result_df = stage(spark, awkward_docs, data_dir("sf0.001"))
    flat_df = (
        explode_pieces(result_df)
        if stage is corpus_pipeline.pack_sequences
        else result_df
    )
    assert {1, 2} <= {row.doc_id for row in flat_df.collect()}
    assert stage(spark, awkward_docs.limit(0), data_dir("sf0.001")).collect() == []


def test_pack_sequences_preserves_all_tokens(spark, table, tmp_path):
    texts = [
        generate_text(n, word_count)
        for n, word_count in enumerate([5_000, 900, 700, 40, 3])
    ] + [None]
    docs = table(enumerate(texts), "doc_id bigint, text string")
    sequences, pieces = (
        corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect(),
        [],
    )
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert (
            len(token_ids)
            == sequence.length
            == sum(piece.length for piece in sequence.pieces)
            <= tokens.MAX_SEQUENCE_TOKENS
        )
        pieces += [
            (
                piece.doc_id,
                piece.piece,
                token_ids[piece.offset : piece.offset + piece.length],
            )
            for piece in sequence.pieces
        ]
    assert len(sequences) < len(pieces)
    tokenizer = Tokenizer.from_file(tokens.resolve_tokenizer_path(TOKENIZER))
    for doc_id, text in enumerate(texts):
        doc_tokens = [
            token
            for piece_doc_id, _, token_ids in sorted(pieces)
            if piece_doc_id == doc_id
            for token in token_ids
        ]
        assert doc_tokens == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
