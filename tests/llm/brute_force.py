"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import defaultdict
from itertools import combinations

import numpy as np
import xxhash

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def tokenize_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_CASE)
    )


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1) if n]


def count_unigram_tokens(text: str | None, costs: dict[str, int]) -> int:
    """Count tokens using Viterbi over the full text, with no pre-tokenization, trie or automaton."""
    text = " " + text.replace("▁", " ") if text else ""
    best = [(0, 0)]
    for end, char in enumerate(text, 1):
        candidates = [
            (best[start][0] + costs[text[start:end]], best[start][1] + 1)
            for start in range(max(end - 16, 0), end)
            if text[start:end] in costs
        ]
        best.append(
            min(candidates, default=(best[-1][0], best[-1][1] + len(char.encode())))
        )
    return best[-1][1]


def compute_ngram_overlap(
    text: str | None, items: list[tuple], window_size: int
) -> tuple[int, int, list[str]]:
    """Return the word count, the matched word count and the IDs of the matching benchmark items."""
    words = tokenize_alphanumeric(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        n = min(len(tokenize_alphanumeric(item_text)), window_size)
        item_ngrams = set(word_ngrams(tokenize_alphanumeric(item_text), n))
        for start, ngram in enumerate(word_ngrams(words, n)):
            if ngram in item_ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(words), len(matched_positions), sorted(matched_ids)


def simhash(text: str | None) -> int:
    words = tokenize_whitespace(text)
    shingles = word_ngrams(words, min(len(words), 3))
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}


def hamming_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    ids = list(fingerprints)
    bits = np.array([value % 2**64 for value in fingerprints.values()], "u8")
    edges = [
        (ids[i], ids[j])
        for i in range(len(ids))
        for j in np.flatnonzero(np.bitwise_count(bits[:i] ^ bits[i]) <= radius)
    ]
    return connected_components(ids, edges)


def find_duplicate_word_positions(
    texts: dict[int, str], min_words: int, threshold: float
) -> dict[int, set[int]]:
    """Return, per text, word positions in exact n-grams or similar paragraphs of an earlier text."""
    duplicate_positions = defaultdict(set)
    first_seen = {}
    paragraphs = {}
    for doc_id, text in sorted(texts.items()):
        for offset, ngram in enumerate(
            word_ngrams(tokenize_whitespace(text), min_words)
        ):
            if first_seen.setdefault(hash(ngram), doc_id) != doc_id:
                duplicate_positions[doc_id].update(range(offset, offset + min_words))
        offset = 0
        for words in map(tokenize_whitespace, text.split("\n")):
            if len(words) >= min_words:
                paragraphs[doc_id, offset, offset + len(words)] = set(
                    word_ngrams(words, 5)
                )
            offset += len(words)

    inverted_index = defaultdict(list)
    for span, shingles in paragraphs.items():
        for shingle in shingles:
            inverted_index[shingle].append(span)
    edges = [
        (a, b)
        for a, b in {
            pair for spans in inverted_index.values() for pair in combinations(spans, 2)
        }
        if len(paragraphs[a] & paragraphs[b]) / len(paragraphs[a] | paragraphs[b])
        >= threshold
    ]
    for (doc_id, start, end), (canonical_id, *_) in connected_components(
        paragraphs, edges
    ).items():
        if doc_id != canonical_id:
            duplicate_positions[doc_id].update(range(start, end))
    return duplicate_positions


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid_match(pii_type: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if pii_type == "ip":
            return max(map(int, value.split("."))) <= 255
        if pii_type == "card":
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return pii_type == "email" or 10 <= len(digits) <= 15

    spans = [
        (pii_type, *match.span())
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid_match(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
