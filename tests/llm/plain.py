"""Plain Python reference implementations of the text operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import groupby

import xxhash


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def blank_split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_split(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def sliding_windows(items, size: int) -> list:
    items = items if isinstance(items, bytes) else tuple(items)
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def positions_to_spans(positions: set[int]) -> tuple[tuple[int, int], ...]:
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return tuple((run[0][1], run[-1][1] + 1) for run in runs)


def find_repeated_positions(
    docs: list[tuple], size: int, within_documents: bool
) -> list[set[int]]:
    """For each ``(id, sequence)``, return the positions in windows that also occur earlier."""

    def iter_occurrences(doc_id, items):
        for start, window in enumerate(sliding_windows(items, size)):
            sort_key = math.inf if doc_id is None else doc_id, (
                start if within_documents else 0
            )
            yield window, sort_key, start

    earliest = {}
    for doc in docs:
        for window, sort_key, _ in iter_occurrences(*doc):
            earliest[window] = min(sort_key, earliest.get(window, sort_key))
    return [
        {
            position
            for window, sort_key, start in iter_occurrences(*doc)
            if earliest[window] < sort_key
            for position in range(start, start + size)
        }
        for doc in docs
    ]


def compute_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = blank_split(lower(text))
    shingles = sliding_windows(words, min(shingle_size, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def cluster_by_hamming_distance(fingerprints: list[int], radius: int) -> dict[int, int]:
    """Map each fingerprint to the smallest fingerprint in its connected component."""
    roots, unvisited = {}, set(fingerprints)
    for root in sorted(unvisited):
        frontier = {root} & unvisited
        while frontier:
            unvisited -= frontier
            roots |= dict.fromkeys(frontier, root)
            frontier = {
                b for a in frontier for b in unvisited if (a ^ b).bit_count() <= radius
            }
    return roots


def find_benchmark_matches(
    texts: list, items: list[tuple], size: int
) -> list[tuple[set[int], list[str]]]:
    """For each text, return the matched word positions and the sorted IDs of the matching items."""
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := alphanumeric_split(text):
            for ngram in sliding_windows(words, min(size, len(words))):
                ids_by_ngram[ngram].add(item_id)
    sizes = {len(ngram) for ngram in ids_by_ngram}
    matches = []
    for words in map(alphanumeric_split, texts):
        matched_positions, matched_ids = set(), set()
        for length in sizes:
            for start, ngram in enumerate(sliding_windows(words, length)):
                if ngram in ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids_by_ngram[ngram]
        matches.append((matched_positions, sorted(map(str, matched_ids - {None}))))
    return matches


def base_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = blank_split(text)
    lines = [line for line in (text or "").split("\n") if blank_split(line)]
    counts = Counter(sliding_windows(words, 8))
    starts = [
        start
        for start, ngram in enumerate(sliding_windows(words, 8))
        if counts[ngram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({position for start in starts for position in range(start, start + 8)}),
    )


class BackoffModel:
    """Recursive n-gram model with interpolated absolute discounting. None is the end token."""

    def __init__(
        self, texts: list, order: int, min_arc_count: int, min_state_count: int
    ):
        self.order = order
        self.min_state_count = min_state_count
        self.after = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.after[context[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        self.tokens = self.totals.get((), 0)
        self.kept = {
            context: {
                token: n - 0.75 for token, n in counts.items() if n >= min_arc_count
            }
            for context, counts in self.after.items()
        }
        self.masses = {
            context: sum(counts.values()) for context, counts in self.kept.items()
        }

    def events(self, text: str | None) -> list[tuple[tuple, str | None]]:
        tokens = (None, *blank_split(lower(text)), None)
        return [
            (tokens[max(0, n - self.order + 1) : n], tokens[n])
            for n in range(1, len(tokens))
        ]

    def probability(self, context: tuple, token: str | None) -> float:
        if not context:
            return (self.after[()][token] + 1) / (self.tokens + len(self.after[()]) + 1)
        backoff_prob = self.probability(context[1:], token)
        total = self.totals.get(context, 0)
        if total < self.min_state_count:
            return backoff_prob
        return (
            self.kept[context].get(token, 0)
            + (total - self.masses[context]) * backoff_prob
        ) / total

    def describe(self, text: str | None) -> tuple[int, int, int, float, float]:
        """Return total, known and training token counts, then unigram and full log10 likelihood."""
        events = self.events(text)
        return (
            len(events),
            sum(token in self.after[()] for _, token in events),
            self.tokens,
            math.fsum(math.log10(self.probability((), token)) for _, token in events),
            math.fsum(math.log10(self.probability(*event)) for event in events),
        )
