"""Tests for lossless sequence packing and the least-squares packing planner."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scoopflow.functions.sql import with_sql_columns
from scoopflow.llm import packing, packing_plan, queries
from scoopflow.llm.tokens import TokenizerModel
from tests.llm import corpus, plain
from tests.support import make_df, collect_rows

PIECES_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT, offset STRING"


def reference_token_ids(
    texts, filename=queries.PACKING_TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(plain.tokenizer_file(filename))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


def test_chunks_cover_documents_and_fill_sequences_with_little_padding(spark, tmp_path):
    rng = random.Random(0)
    texts = [corpus.prose(n, int(rng.lognormvariate(5, 1))) for n in range(300)]
    texts += [texts[0]] * 150 + ["a " * n for n in (4094, 4095, 4096, 8191)]
    docs = dict([*enumerate(texts), *corpus.edge_case_documents()])
    result = queries.packed_pieces(
        spark, corpus.write_data_folder(tmp_path, documents=docs.items())
    )
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert result.dtypes == [(name, "bigint") for name in columns]
    ids_by_doc = dict(zip(docs, reference_token_ids(docs.values())))
    assert (
        plain.assert_valid_packing(result.toArrow().to_pylist(), ids_by_doc, 4096)
        < 0.02
    )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_full_text_encoding(name):
    rng = random.Random(0)
    fragments = [*" \n\t\x07\x1c\x85\u00a0\u0301'sAΣİé9.😀", "'ll", "<|endoftext|>"]
    fragments += [*" JJs,\u030c", "<|EndOfText|>", "<|", "Endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts += map(corpus.prose, range(50))
    encoded = (
        TokenizerModel(plain.tokenizer_file(name), 2)
        .encode_texts(pa.array(texts))
        .to_pylist()
    )
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in encoded
    ] == reference_token_ids(texts, name)


def test_sequences_contain_every_row_once_and_are_padded(spark):
    rows = [
        (1, corpus.prose(1)),
        (1, corpus.prose(1)),
        (None, corpus.prose(2, 9)),
        (3, None),
    ]
    packed = packing.pack_documents(
        corpus.table(spark, rows), queries.load_packing_tokenizer(), 100
    )
    sequences = packing.assemble_sequences(packed, 100, pad_id=70_000)
    chunks = []
    for _, n_tokens, offsets, ids in collect_rows(sequences):
        ids = np.frombuffer(ids, "<u4")
        assert len(ids) == (n_tokens if n_tokens.bit_count() == 1 else 100)
        assert (ids[n_tokens:] == 70_000).all()
        chunks += [chunk.tolist() for chunk in np.split(ids[:n_tokens], offsets[1:])]
    ids_by_doc = dict(zip(dict(rows), reference_token_ids(dict(rows).values())))
    spans = collect_rows(packed.select("doc_id", "start", "length"))
    assert sorted(chunks) == sorted(
        ids_by_doc[doc_id][start : start + n] for doc_id, start, n in spans
    )
    coverage = Counter(
        (doc_id, start + i) for doc_id, start, n in spans for i in range(n)
    )
    assert coverage == Counter(
        (doc_id, i) for doc_id, _ in rows for i in range(len(ids_by_doc[doc_id]))
    )
    assert packing.assemble_sequences(packed.limit(0)).isEmpty()
    assert packing.assemble_sequences(
        with_sql_columns(packed, ids="BINARY(NULL)")
    ).isEmpty()


@pytest.mark.parametrize(
    "lengths", [(2100, 2100), (2049, 3000), (1400, 1400), (9, 9), (2, 20)]
)
def test_padding_is_small_for_any_length_distribution(spark, lengths):
    rng = random.Random(0)
    sequence_lengths = Counter()
    sizes = [rng.randint(*lengths) for _ in range(5000)]
    packed = packing.pack_chunks(
        make_df(spark, [(n, 0, s) for n, s in enumerate(sizes)], PIECES_SCHEMA)
    )
    doc_offsets = [0] * len(sizes)
    for doc_id, start, length, sequence_id, offset in sorted(
        collect_rows(packed), key=lambda r: r[3:]
    ):
        assert (start, offset) == (doc_offsets[doc_id], sequence_lengths[sequence_id])
        doc_offsets[doc_id], sequence_lengths[sequence_id] = (
            start + length,
            offset + length,
        )
    *all_but_last, last = (
        sequence_lengths[sequence_id] for sequence_id in range(len(sequence_lengths))
    )
    assert doc_offsets == sizes and last <= 4096
    assert all(0.98 * 4096 < n_tokens <= 4096 for n_tokens in all_but_last)


def test_chunks_that_fit_together_are_not_split(spark):
    chunks = make_df(
        spark, [(n, 0, (2500, 1000, 590)[n % 3]) for n in range(300)], PIECES_SCHEMA
    )
    summary = packing.pack_chunks(chunks).selectExpr("count(*)", "max(sequence_id)")
    assert collect_rows(summary) == [(300, 99)]


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_chunks(
            make_df(spark, [(1, 0, n) for n in (None, 0, 50, 51)], PIECES_SCHEMA), 50
        )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 30, 10**4, 10**10]), min_size=1, max_size=40)
)
def test_plan_assigns_every_chunk_for_any_histogram(counts):
    assigned = Counter()
    for layout in packing_plan.plan_layouts(np.array([0, *counts])):
        assert sum(size * count for size, count in layout.sizes.items()) <= len(counts)
        assigned.update(
            {size: count * layout.repeats for size, count in layout.sizes.items()}
        )
    assert assigned == Counter(dict(enumerate(counts, 1)))


def test_least_squares_is_optimal_and_leaves_few_chunks_for_greedy_packing():
    rng = np.random.default_rng(0)
    sizes, counts = packing_plan.enumerate_exact_fits(64)
    assert ((sizes * counts).sum(axis=1) == 64).all()
    for mostly_long in (True, False):
        lengths = (
            rng.lognormal(3.5 if mostly_long else 2.3, 0.7, 100_000).astype(int) % 64
            + 1
        )
        histogram = np.bincount(lengths, minlength=65)
        repeats = packing_plan.non_negative_least_squares(sizes, counts, histogram)
        residual = histogram - np.bincount(
            sizes.ravel(), (counts * repeats[:, None]).ravel()
        )
        neg_gradient = (counts * residual[sizes]).sum(axis=1)
        assert (
            repeats.min() >= 0
            and neg_gradient.max() < 0.1
            and abs(neg_gradient[repeats > 0]).max() < 0.1
        )
    assert packing_plan.solve_layouts(histogram)[1].sum() < 200
