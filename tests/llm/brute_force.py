"""Brute-force reference implementations of the corpus operators. Rows are (id, text)."""

import math
import re
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def flagged_ranges(flags) -> list[tuple[int, int]]:
    """Return the half-open index ranges of consecutive true flags."""
    ranges, start = [], 0
    for flag, group in groupby(flags):
        end = start + len(list(group))
        if flag:
            ranges.append((start, end))
        start = end
    return ranges


def remove_repeated_substrings(rows, min_length: int) -> list[tuple]:
    """Return (id, removed ranges, remaining bytes) for each row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - min_length + 1):
            first_doc_ids.setdefault(data[start : start + min_length], doc_id)
    results = []
    for doc_id, data in encoded:
        mask = [False] * len(data)
        for start in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + min_length]] < doc_id
            ):
                mask[start : start + min_length] = [True] * min_length
        results.append(
            (
                doc_id,
                flagged_ranges(mask),
                bytes(b for b, removed in zip(data, mask) if not removed),
            )
        )
    return results


def jaccard_components(
    rows, threshold: str = "0.8", shingle_size: int = 5
) -> list[tuple]:
    """Return (id, shingle count, smallest id in the connected component) for each row."""
    shingle_sets = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    components = [{index} for index in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and len(a & b) >= Fraction(threshold) * len(a | b):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    member_ids = [
        [rows[m][0] for m in members if rows[m][0] is not None]
        for members in components
    ]
    return [
        (row[0], len(s), min(ids, default=None))
        for row, s, ids in zip(rows, shingle_sets, member_ids)
    ]


def benchmark_overlap(rows, items, window=10, containment="1", k=5) -> list[tuple]:
    """Return (id, matched word ranges, matched benchmark item ids) for each row."""
    results = []
    for doc_id, text in rows:
        doc_tokens = tokenize(text)
        hit_mask = [False] * len(doc_tokens)
        matched_ids = set()
        for item_id, item_text in items:
            item_tokens = tokenize(item_text)
            width = min(window or len(item_tokens), len(item_tokens))
            ngram_size = min(k, width)
            offsets = range(width - ngram_size + 1)
            min_matches = math.ceil(Fraction(containment) * len(offsets))
            for item_start in range(len(item_tokens) - width + 1 if item_tokens else 0):
                for start in range(len(doc_tokens) - width + 1):
                    a, b = (
                        doc_tokens[start : start + width],
                        item_tokens[item_start : item_start + width],
                    )
                    if (
                        sum(
                            a[o : o + ngram_size] == b[o : o + ngram_size]
                            for o in offsets
                        )
                        >= min_matches
                    ):
                        hit_mask[start : start + width] = [True] * width
                        matched_ids.add(item_id)
        results.append(
            (doc_id, flagged_ranges(hit_mask), sorted(map(str, matched_ids - {None})))
        )
    return results


def nearest_neighbours(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    """Return (id, cosine similarity) for the k nearest neighbours, excluding the query itself."""
    query = np.array(vectors[query_id])
    similarities = {
        vector_id: float(
            np.sum(query * v) / (np.linalg.norm(query) * np.linalg.norm(v))
        )
        for vector_id, v in vectors.items()
        if vector_id != query_id and len(v) == len(query)
    }
    return sorted(similarities.items(), key=lambda pair: (-pair[1], pair[0]))[:k]
