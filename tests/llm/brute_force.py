"""Brute-force reference implementations of the operators, using (doc_id, text) pairs."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np

Texts = list[tuple[int, str | None]]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(items: list, size: int) -> list[tuple]:
    return list(zip(*(items[offset:] for offset in range(size))))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def shingles(text: str | None, size: int) -> set[tuple]:
    lowercase_words = words((text or "").encode().lower().decode())
    return set(ngrams(lowercase_words, min(size, len(lowercase_words))))


def near_duplicates(
    texts: Texts, shingle_size: int, min_percent: int = 80
) -> list[tuple]:
    """Cluster by exact Jaccard similarity and return (doc_id, n_shingles, component_id, kept)."""
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in texts}
    inverted_index = defaultdict(list)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for doc_id, doc_shingles in shingle_sets.items():
        overlaps = Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        )
        for other_id, overlap in overlaps.items():
            is_match = 100 * overlap >= min_percent * (
                len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            )
            if is_match and other_id not in components[doc_id]:
                merged = components[doc_id] | components[other_id]
                components.update(dict.fromkeys(merged, merged))
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (k, len(shingle_sets[k]), min(components[k]), k == min(components[k]))
        for k, _ in texts
    ]


def without_repeats(texts: Texts, window_size: int) -> list[tuple]:
    """Remove n-grams seen in a lower doc_id and return (doc_id, n_words, n_removed, text) rows."""
    first_doc_ids = {}
    for doc_id, text in sorted(texts, key=lambda row: row[0]):
        for ngram in ngrams(words(text), window_size):
            first_doc_ids.setdefault(ngram, doc_id)
    rows = []
    for doc_id, text in texts:
        doc_words = words(text)
        repeat_starts = (
            i
            for i, ngram in enumerate(ngrams(doc_words, window_size))
            if first_doc_ids[ngram] < doc_id
        )
        removed = {
            pos for start in repeat_starts for pos in range(start, start + window_size)
        }
        deduplicated_text = " ".join(
            word for pos, word in enumerate(doc_words) if pos not in removed
        )
        rows.append((doc_id, len(doc_words), len(removed), deduplicated_text))
    return rows


def quality_counts(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(ngrams(doc_words, 3))
    repeat_starts = (
        i
        for i, trigram in enumerate(ngrams(doc_words, 3))
        if trigram_counts[trigram] > 1
    )
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(doc_words) < 50 or 100 * n_repeat_words > 50 * len(doc_words)
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def find_known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return a (kind, start, end) span for each match of a known secret pattern."""
    key_regex = "(password|passwd|secret|token|api_?key)"
    assignment_regex = key_regex + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_regex, re.IGNORECASE | re.ASCII), 2, 6),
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


def find_nearest_neighbours(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[float, int]]:
    """Return (Euclidean distance, id) for the k nearest neighbours, excluding the query itself."""
    diffs = np.array(list(vectors.values())) - vectors[query_id]
    candidates = zip(np.sqrt((diffs**2).sum(axis=1)).tolist(), vectors)
    return sorted(pair for pair in candidates if pair[1] != query_id)[:k]
