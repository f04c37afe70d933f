"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from collections.abc import Mapping
from itertools import combinations, groupby

from tokenizers import Tokenizer

Texts = Mapping[int, str | None]


def find_similarity_clusters(
    texts: Texts, n: int = 5, threshold: float = 0.8
) -> list[tuple]:
    def get_ngrams(text: str | None) -> set:
        words = (text or "").lower().split()
        return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}

    ngrams = {doc_id: get_ngrams(text) for doc_id, text in texts.items()}
    parent = {doc_id: doc_id for doc_id in texts}
    link_counts = Counter()

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for left_id, right_id in combinations(ngrams, 2):
        n_shared = len(ngrams[left_id] & ngrams[right_id])
        if (
            n_shared / (len(ngrams[left_id]) + len(ngrams[right_id]) - n_shared)
            >= threshold
        ):
            link_counts.update([left_id, right_id])
            min_root, max_root = sorted([find_root(left_id), find_root(right_id)])
            parent[max_root] = min_root
    return [(doc_id, find_root(doc_id), link_counts[doc_id]) for doc_id in texts]


def find_repeated_spans(texts: Texts, length: int) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        repeat_mask = bytearray(len(content))
        for offset in range(len(content) - length + 1):
            if content[offset : offset + length] in seen:
                repeat_mask[offset : offset + length] = b"x" * length
            seen.add(content[offset : offset + length])
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", repeat_mask)]
    return spans


def get_segments_outside_spans(
    content: bytes | str, spans: list[tuple[int, int]]
) -> list:
    boundaries = [0, *(offset for span in spans for offset in span), len(content)]
    return [content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def find_known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def max_window_entropy(candidate: str, window_size: int) -> float:
    def entropy(window: str) -> float:
        probs = [len(list(group)) / window_size for _, group in groupby(sorted(window))]
        return -sum(p * math.log2(p) for p in probs)

    return max(
        entropy(candidate[i : i + window_size])
        for i in range(len(candidate) - window_size + 1)
    )


def tokenize_texts(
    texts: Texts, tokenizer_path: str, eos_id: int
) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for doc_id, text in texts.items()
    }


def min_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {tuple(sorted([*loads, first]))} | {
        tuple(sorted([*loads[:i], load + first, *loads[i + 1 :]]))
        for i, load in enumerate(loads)
        if load + first <= capacity
    }
    return min(min_bin_count(rest, capacity, candidate) for candidate in candidates)


def top_k_by_dot_product(
    vectors: Mapping[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        ranked = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results
