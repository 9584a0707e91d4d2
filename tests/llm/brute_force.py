"""Brute-force reference implementations of the operators."""

import re
from bisect import bisect_left, insort
from itertools import combinations

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def shingles(text, width):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[i : i + width])
        for i in range(max(bool(words), len(words) - width + 1))
    }


def components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups.update(dict.fromkeys(merged := groups[src] | groups[dst], merged))
    return {node: min(group) for node, group in groups.items()}


def near_duplicates(docs, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in docs}

    def is_similar(a, b):
        passes_length_filter = a and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        return passes_length_filter and 100 * len(a & b) >= 80 * len(a | b)

    cluster_ids = components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ],
    )
    return [
        (i, len(shingle_sets[i]), cluster_ids[i], cluster_ids[i] == i) for i, _ in docs
    ]


def top_k(queries, vectors, k):
    rows = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in vectors
            if i != query_id
        ]
        rows += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


def count_best_fit_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(best_fit) if best_fit < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def remove_repeated_bytes(docs, length):
    """Return the removed byte ranges and the remaining bytes for each document ID."""
    seen, result = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        ranges = [match.span() for match in re.finditer(b"\1+", mask)]
        result[doc_id] = ranges, bytes(
            byte for byte, removed in zip(data, mask) if not removed
        )
    return result


def find_validated_spans(text):
    def get_digits(value):
        return [int(digit) for digit in value if digit.isdigit()]

    def passes_luhn(value):
        products = (
            digit * (1 + i % 2) for i, digit in enumerate(get_digits(value)[::-1])
        )
        return sum(product // 10 + product % 10 for product in products) % 10 == 0

    pii_rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 13 <= len(get_digits(v)) <= 19 and passes_luhn(v),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(get_digits(v)) <= 15),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in pii_rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
