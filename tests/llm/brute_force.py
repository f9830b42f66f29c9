"""Brute-force reference implementations of the LLM data operators."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

from tests.llm.samples import Row


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, size: int = 5) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size, 0) + 1)
        }
        if words
        else set()
    )


def links(sets: list[set], threshold: Fraction) -> list[tuple[int, int, float]]:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    scores = (
        (a, b, Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap))
        for a, b, overlap in overlaps
        if overlap
    )
    return [(a, b, float(jaccard)) for a, b, jaccard in scores if jaccard >= threshold]


def components(
    rows: list[Row], size: int = 5, threshold: Fraction = Fraction(3, 4)
) -> list[tuple]:
    shingle_sets = [shingles(text, size) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    for a, b, _ in links(shingle_sets, threshold):
        if clusters[a] is not clusters[b]:
            clusters[a] |= clusters[b]
            for member in clusters[a]:
                clusters[member] = clusters[a]
    min_ids = [
        min({rows[member][0] for member in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (doc_id, len(shingle_set), min_id)
        for (doc_id, _), shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    ]


def base_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def remove_repeated_spans(rows: list[Row], length: int) -> list[tuple]:
    """Return each row's id, original byte length, retained bytes and number of removed spans."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[start : start + length])
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[hash(text[start : start + length])] > 1:
                removal_mask[start : start + length] = b"\1" * length
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                retained_bytes,
                sum(is_removed for is_removed, _ in groupby(removal_mask)),
            )
        )
    return results


def repeated_passages(rows: list[Row], size: int) -> list[tuple]:
    """Return the document id and byte range of each maximal span covered by repeated ``size``-word n-grams."""
    ngrams = [
        (
            doc_id,
            tuple(word[0] for word in words[start : start + size]),
            words[start],
            words[start + size - 1],
        )
        for doc_id, words in (
            (doc_id, list(re.finditer(rb"\S+", text.encode()))) for doc_id, text in rows
        )
        for start in range(len(words) - size + 1)
    ]
    counts = Counter(ngram for _, ngram, _, _ in ngrams)
    results = []
    for doc_id, ngram, first_word, last_word in ngrams:
        if counts[ngram] > 1:
            overlaps_previous = (
                results
                and results[-1][0] == doc_id
                and first_word.start() <= results[-1][2]
            )
            results.append(
                (
                    doc_id,
                    results.pop()[1] if overlaps_previous else first_word.start(),
                    last_word.end(),
                )
            )
    return results


def edit_distance(source: list, target: list) -> int:
    current = list(range(len(target) + 1))
    for i, source_item in enumerate(source, 1):
        previous, current = current, [i]
        for j, target_item in enumerate(target):
            current.append(
                min(
                    previous[j] + (source_item != target_item),
                    previous[j + 1] + 1,
                    current[-1] + 1,
                )
            )
    return current[-1]
