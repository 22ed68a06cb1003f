"""Brute-force reference implementations of the operators in pure Python."""

import re
import string
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def windows(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def expected_passage_dedup(rows: list[tuple], width: int) -> list[tuple]:
    """Return each row's ID, word count and words not covered by n-grams from earlier documents."""
    min_id_by_ngram = {}
    for doc_id, text in rows:
        for ngram in windows(words(text), width) if doc_id is not None else ():
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    result = []
    for doc_id, text in rows:
        tokens, removed = words(text), set()
        for start, ngram in enumerate(windows(tokens, width)):
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id:
                removed.update(range(start, start + width))
        result.append(
            (
                doc_id,
                len(tokens),
                [w for pos, w in enumerate(tokens) if pos not in removed],
            )
        )
    return result


def expected_contamination(
    rows: list[tuple], items: list[tuple], width: int = 13
) -> list[tuple]:
    """Return each row's ID, word count, matched word count, sorted item IDs and contamination flag."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = terms(text)
        for ngram in windows(tokens, min(width, len(tokens))) if tokens else ():
            item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    result = []
    for doc_id, text in rows:
        tokens = terms(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(windows(tokens, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)
        result.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
                is_contaminated,
            )
        )
    return result


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = words(ascii_lower(text))
    return set(windows(tokens, min(width, len(tokens)))) if tokens else set()


def near_duplicate_groups(
    rows: list[tuple], width: int, threshold_pct: int = 80
) -> list[tuple]:
    """Return each row's ID, shingle count and the minimum ID in its connected component."""
    shingle_sets = [set(map(hash, shingles(text, width))) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and labels[a] != labels[b]
        ):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                labels = [
                    labels[a] if label == labels[b] else label for label in labels
                ]
    ids_by_label = defaultdict(list)
    for (doc_id, _), label in zip(rows, labels):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    return [
        (r[0], len(s), min(ids_by_label[label], default=None))
        for r, s, label in zip(rows, shingle_sets, labels)
    ]


def expected_text_counts(text: str | None) -> tuple:
    """Count the words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = windows(tokens, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        pos + k
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def expected_source_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    """Allocate the budget by weight, redistributing until no source exceeds its epoch cap."""
    capped = {source: 0 for source in sizes if not weights[source]}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped
