"""Brute-force reference implementations of the corpus operators."""

import math
import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations, groupby, pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import xxhash

WHITESPACE = " \t\n\v\f\r"
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = (text or "").split("\n")
    trigram_counts = Counter(tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2))
    repeat_starts = [
        i for i in range(len(tokens)) if trigram_counts[tuple(tokens[i : i + 3])] > 1
    ]
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(n - 1 for line, n in Counter(lines).items() if words(line)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )


def simhash(text: str | None, ngram_size: int = 3) -> int:
    tokens = words(ascii_lower(text or ""))
    starts = range(max(len(tokens) - ngram_size + 1, 1)) if tokens else ()
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[i : i + ngram_size]), 42) for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component.

    Compares all pairs of unsigned fingerprints and connects those whose Hamming distance is at
    most ``max_distance``.
    """
    ids = sorted(fingerprints)
    values = np.array([fingerprints[i] for i in ids], np.uint64)
    component_by_id = {}
    for root in range(len(ids)):
        frontier = [root]
        while frontier:
            if ids[node := frontier.pop()] not in component_by_id:
                component_by_id[ids[node]] = ids[root]
                distances = np.bitwise_count(values ^ values[node])
                frontier.extend(np.flatnonzero(distances <= max_distance))
    return component_by_id


def find_known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (secret_type, *match.span())
        for secret_type, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def assert_valid_packing(
    chunks: list[dict], tokens_by_doc: dict[int, list[int]], seq_len: int
) -> float:
    """Assert that the chunks exactly cover all documents and sequences; return the padding ratio."""
    doc_offsets = defaultdict(int)
    seq_offsets = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        tokens = tokens_by_doc[chunk["doc_id"]]
        assert (chunk["start"], chunk["doc_tokens"]) == (
            doc_offsets[chunk["doc_id"]],
            len(tokens),
        )
        doc_offsets[chunk["doc_id"]] += chunk["length"]
        chunk_tokens = np.array(
            tokens[chunk["start"] : doc_offsets[chunk["doc_id"]]], "<u4"
        )
        assert chunk["ids_crc32"] == zlib.crc32(chunk_tokens)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == seq_offsets[chunk["sequence_id"]]
        seq_offsets[chunk["sequence_id"]] += chunk["length"]
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert (
        sorted(seq_offsets) == list(range(len(seq_offsets)))
        and max(seq_offsets.values()) <= seq_len
    )
    return 1 - sum(seq_offsets.values()) / (len(seq_offsets) * seq_len)


def exact_duplicates(rows: list[tuple]) -> list[tuple]:
    ids_by_hash, report = defaultdict(list), []
    for doc_id, text in rows:
        ids_by_hash[digest(re.sub(f"[{WHITESPACE}]+", " ", text or ""))].append(doc_id)
    for text_hash, ids in ids_by_hash.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        report += [
            (doc_id, ids[0], len(ids), i == 0, text_hash)
            for i, doc_id in enumerate(ids)
        ]
    return report


def common_lines(rows: list[tuple]) -> list[tuple]:
    ids_by_line, report = defaultdict(set), []
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            ids_by_line[ascii_lower(line.strip(WHITESPACE))].add(doc_id)
    owner_by_line = {
        key: max(ids)
        for key, ids in ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            x
            for x in lines
            if owner_by_line.get(ascii_lower(x.strip(WHITESPACE)), doc_id) == doc_id
        ]
        report.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                digest("\n".join(retained_lines)),
            )
        )
    return report


def language_p_value(
    token: str, alphabet: str, char_classes: tuple[str, ...], excess: float
) -> float:
    n, k = len(token), len(alphabet)
    class_by_char = {
        char: char_class for char_class in char_classes for char in char_class
    }
    class_probs = {
        c: size / k for c, size in Counter(map(class_by_char.get, alphabet)).items()
    }
    chi_squared = sum((token.count(char) - n / k) ** 2 / (n / k) for char in alphabet)
    statistic = (chi_squared - k + 1) ** 2 / (2 * (k - 1) * (1 - 1 / n))

    sum_p2, sum_p3 = (sum(p**power for p in class_probs.values()) for power in (2, 3))
    runs_deviation = (
        len(list(groupby(token, class_by_char.get))) - 1 - (n - 1) * (1 - sum_p2)
    )
    statistic += runs_deviation**2 / (
        (n - 1) * sum_p2 * (1 - sum_p2) + 2 * (n - 2) * (sum_p3 - sum_p2**2)
    )
    centred = [alphabet.index(char) - (k - 1) / 2 for char in token]
    statistic += (sum(a * b for a, b in pairwise(centred)) * 12 / (k * k - 1)) ** 2 / (
        n - 1
    )
    class_counts = Counter(map(class_by_char.get, token))
    statistic += sum(
        (class_counts[c] - n * p) ** 2 / (n * p) for c, p in class_probs.items()
    )

    z = math.sqrt(statistic) - math.sqrt(max(excess + len(class_probs) + 1, 0))
    return (1 + math.tanh((1.5976 * z + 0.070566 * z**3) / 2)) / 2


def find_ngram_overlaps(
    docs: list[tuple], items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Return each document's ID, word count, matched positions and matching benchmark item IDs."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
        )

    ids_by_ngram, report = defaultdict(set), []
    for item_id, text in items:
        item_tokens = tokenize(text)
        for start in (
            range(max(len(item_tokens) - ngram_size, 0) + 1) if item_tokens else ()
        ):
            ids_by_ngram[item_tokens[start : start + ngram_size]].add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, text in docs:
        doc_tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in range(1, ngram_size + 1):
            for start in range(len(doc_tokens) - size + 1):
                if item_ids := ids_by_ngram.get(doc_tokens[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        report.append(
            (doc_id, len(doc_tokens), sorted(matched_positions), sorted(matched_ids))
        )
    return report


def is_one_edit_apart(a: str, b: str) -> bool:
    n = len(os.path.commonprefix([a, b]))
    return a != b and (a[n + 1 :] in (b[n + 1 :], b[n:]) or a[n:] == b[n + 1 :])


def spelling_groups(tokens: list[str | None]) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(tokens).items()
        if len(word or "") >= 6 and n >= 5
    }
    neighbours, parents = defaultdict(list), {}
    for a, b in combinations(counts, 2):
        if abs(len(a) - len(b)) <= 1 and is_one_edit_apart(a, b):
            neighbours[a].append(b)
            neighbours[b].append(a)
    for word, candidates in neighbours.items():
        if (
            counts[most_frequent := max(sorted(candidates), key=counts.get)]
            >= 5 * counts[word]
        ):
            parents[word] = most_frequent

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w in counts
    ]


def inner_product(a: list, b: list) -> int:
    dot_product = sum(int(x) * int(y) for x, y in zip(a, b))
    return max(1 - 2**63, min(dot_product, 2**63 - 1))


def mine_triplets(
    rows, anchors, n_positives=5, n_negatives=3, min_pct=50, max_pct=95, scale=256
):
    """Mine (anchor, positive, negative) triplets from two lists of (ID, label, vector) rows."""

    def quantize_valid_rows(input_rows: list[tuple]) -> dict[int, tuple]:
        quantized_rows = [
            (vec_id, (label, [math.floor(scale * x) for x in vector]))
            for vec_id, label, vector in input_rows
            if None not in (vec_id, label, vector, *(vector or ()))
            and all(map(math.isfinite, vector))
        ]
        return dict(sorted(quantized_rows, reverse=True))

    rows, triplets = quantize_valid_rows(rows), []
    for anchor_id, (label, vector) in quantize_valid_rows(anchors).items():
        scores = {vec_id: inner_product(vector, row[1]) for vec_id, row in rows.items()}
        ranked_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        neg_ids = [vec_id for vec_id in ranked_ids if rows[vec_id][0] != label]
        for pos_id in [i for i in ranked_ids if rows[i][0] == label and i != anchor_id][
            :n_positives
        ]:
            semi_hard_ids = [
                i
                for i in neg_ids
                if min_pct * scores[pos_id]
                <= 100 * scores[i]
                <= max_pct * scores[pos_id]
            ]
            top_negatives = enumerate(semi_hard_ids[:n_negatives], 1)
            triplets += [
                (anchor_id, pos_id, rank, i, scores[pos_id], scores[i])
                for rank, i in top_negatives
            ]
    return triplets
