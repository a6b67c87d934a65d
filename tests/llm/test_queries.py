"""Tests for the corpus queries against the Parquet test datasets."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from riskloom.llm import queries, queries_sql, tokens
from tests.llm import brute_force
from tests.support import (
    assert_same_rows,
    collect_column,
    data_dir,
    physical_plan,
    run_sql,
)


def stored(scale: str, column: str = "text", table: str = "documents") -> list:
    arrow_table = pq.read_table(f"{data_dir(scale)}/{table}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0])[column].to_pylist()


@pytest.mark.parametrize(
    "name", ["near_duplicate_components", "quality_verdicts", "boilerplate_lines"]
)
def test_query_matches_sql_reference(spark, name):
    input_dir = data_dir("sf0.01")
    assert_same_rows(
        getattr(queries, name)(spark, input_dir),
        run_sql(getattr(queries_sql, name.upper()), input_dir),
    )


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.boilerplate_lines])
def test_line_operators_use_no_python_udfs(spark, query):
    assert not re.search(
        "Python|Arrow|Pandas", physical_plan(query(spark, data_dir("sf0.001")))
    )


def test_language_id_is_accurate_on_held_out_documents(spark):
    rows = (
        queries.document_languages(spark, data_dir("sf0.01"))
        .orderBy("doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == lang
                for row, lang in zip(rows, stored("sf0.01", "lang"))
                if row.held_out
            ]
        )
        > 0.97
    )


def test_pii_counts_and_hashes_match_reported_spans(spark):
    rows = queries.personal_data(spark, data_dir("sf0.01")).orderBy("doc_id").collect()
    for row, text in zip(rows, stored("sf0.01"), strict=True):
        base_spans = [
            span
            for span in row.spans.split(",")
            if re.match("(email|ip|card|phone):", span)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_email == text.count(
            "@"
        ) and row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)


def test_packing_preserves_all_tokens_with_near_optimal_sequence_count(spark):
    rows = queries.packed_sequences(spark, data_dir("sf0.01")).collect()
    tokenizer = Tokenizer.from_file(tokens.resolve_tokenizer_path(queries.TOKENIZER))
    expected = []
    for doc_id, encoding in enumerate(
        tokenizer.encode_batch(stored("sf0.01"), add_special_tokens=False)
    ):
        token_ids = np.array([*encoding.ids, 0], "<u4")
        pieces = np.split(token_ids, range(2048, len(token_ids), 2048))
        expected += [
            (doc_id, n, 2048 * n, len(piece), zlib.crc32(piece))
            for n, piece in enumerate(pieces)
        ]
    assert sorted(row[:5] for row in rows) == expected
    assert len({row.sequence_id for row in rows}) <= 1.005 * math.ceil(
        sum(row.length for row in rows) / 2048
    )


def test_flags_documents_containing_verbatim_benchmark_items(spark):
    items = [" ".join(item.split()) for item in stored("sf0.01", table="benchmark")]
    verbatim = np.array(
        [
            any(item in " ".join(text.split()) for item in items)
            for text in stored("sf0.01")
        ]
    )
    flagged = np.array(
        collect_column(
            queries.benchmark_leaks(spark, data_dir("sf0.01")), "contaminated", "doc_id"
        )
    )
    assert (
        verbatim.any() and flagged[verbatim].all() and flagged[~verbatim].mean() < 0.005
    )


def test_repeated_bytes_match_brute_force(spark):
    texts = stored("sf0.001")
    assert queries.repeated_bytes(spark, data_dir("sf0.001")).orderBy(
        "doc_id"
    ).collect() == [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, (text, (spans, deduped)) in enumerate(
            zip(texts, brute_force.remove_repeated_spans(texts, 100))
        )
    ]


def test_repeated_paragraphs_match_brute_force(spark):
    deduped_texts = collect_column(
        queries.repeated_paragraphs(spark, data_dir("sf0.001")), "text", "doc_id"
    )
    assert deduped_texts == brute_force.remove_duplicate_paragraphs(stored("sf0.001"))
