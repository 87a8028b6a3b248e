"""Tests for the five pipeline stages on synthetic data and for every query on empty tables.

All secrets in this file are fake.
"""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from scoopflow.llm import queries
from scoopflow.workspace import save_table
from tests.llm import corpus, plain
from tests.support import assert_same_rows

CLEAN = [(n, corpus.prose(n)) for n in range(150)] + [(150, corpus.prose(150, 5000))]
ABUSIVE = [(n, corpus.abusive(n)) for n in range(200, 260)]
LABELS = [(n, 0) for n in range(100)] + [(n, 1) for n in range(200, 240)]
DUPLICATES = [
    (300, CLEAN[7][1].replace(" ", "\t ")),
    (301, f"{CLEAN[150][1]} more"),
    (311, ""),
]
SECRET_PREFIX = f"{corpus.prose(400)} password: "
INPUT_DOCUMENTS = [
    *CLEAN,
    *ABUSIVE,
    *DUPLICATES,
    (310, None),
    (400, SECRET_PREFIX + "made-up-4-tests"),
]
EXPECTED_DOCUMENTS = [*CLEAN, (310, None), (400, SECRET_PREFIX + "[SECRET]")]


def test_packs_exactly_the_clean_documents(spark, tmp_path):
    folder = corpus.write_data_folder(
        tmp_path, documents=INPUT_DOCUMENTS, labels=LABELS
    )
    chunks = corpus_pipeline.run(spark, folder).toArrow().to_pylist()
    tokenizer = Tokenizer.from_file(
        plain.tokenizer_file(queries.PACKING_TOKENIZER_FILE)
    )
    ids_by_doc = {
        doc_id: tokenizer.encode(text or "").ids + [2]
        for doc_id, text in EXPECTED_DOCUMENTS
    }
    assert plain.assert_valid_packing(chunks, ids_by_doc, 4096) < 0.1
    for chunk in chunks:
        expected = ids_by_doc[chunk["doc_id"]][chunk["start"] :][: chunk["length"]]
        assert np.frombuffer(chunk["ids"], "<u4").tolist() == expected


def test_stages_preserve_columns_and_handle_null_and_duplicate_ids(spark, tmp_path):
    null_id_row = (None, corpus.prose(500))
    duplicate_id_row = (120, corpus.prose(501))
    folder = corpus.write_data_folder(tmp_path, labels=LABELS)
    docs = input_df = corpus.table(
        spark,
        [*INPUT_DOCUMENTS, *CLEAN[:5], null_id_row, null_id_row, duplicate_id_row],
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs = save_table(stage(spark, docs, folder))
    assert_same_rows(
        corpus.unchanged(docs, input_df),
        [*EXPECTED_DOCUMENTS, null_id_row, duplicate_id_row],
    )
    assert_same_rows(
        docs.select("doc_id", "n_chars").dropna(),
        [(400, len(EXPECTED_DOCUMENTS[-1][1]))],
    )
    assert pack(spark, docs, folder).where("start = 0").count() == docs.count()


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.near_duplicates,
        queries.exact_duplicates,
        queries.secret_spans,
        queries.url_verdicts,
        queries.common_lines,
        queries.toxicity_scores,
        queries.piece_round_trips,
        queries.packed_pieces,
        queries.main_texts,
        queries.benchmark_overlaps,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, corpus.write_data_folder(tmp_path)).collect() == []
