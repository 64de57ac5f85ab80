"""Score texts with an n-gram language model represented as a weighted backoff automaton.

Each state is a context of preceding tokens. Its arcs hold the smoothed probabilities of the tokens
observed after it, and its failure arc applies a backoff weight and drops the oldest context token.
Smoothing is interpolated absolute discounting over an add-one unigram distribution.

The model grows with the corpus, so it stays distributed. N-grams are counted over all training
texts, one order per pass, and each block of documents then builds only the states and arcs
reachable from its own texts. N-grams are keyed by 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from linkloom.llm.arrays import distinct_hashes, sizes_to_offsets, segmented_sum
from linkloom.llm.blocks import Block, PartitionedCorpus
from linkloom.llm.hashing import combine_hashes

DISCOUNT = Fraction(3, 4)

_ROOT = 0
_TOKENS_PER_LANE = 64
# Reserved keys used alongside word hashes: end token, total token count and vocabulary size.
_END, _ALL_TOKENS, _VOCABULARY = 2, 0, 1


@dataclass(frozen=True)
class NgramConfig:
    """N-gram order and pruning thresholds.

    A context of up to ``order - 1`` tokens is a state if it occurs at least ``min_state_count``
    times. It has an arc for each token that follows it at least ``min_arc_count`` times. The
    probability mass of pruned arcs goes to the failure arc, so each state's probabilities still
    sum to 1. By default nothing is pruned: every training n-gram is in the model.
    """

    order: int = 3
    min_arc_count: int = 1
    min_state_count: int = 1

    def __post_init__(self):
        if self.order < 1 or not 1 <= self.min_arc_count <= self.min_state_count:
            raise ValueError(
                f"need order >= 1 and 1 <= min_arc_count <= min_state_count: {self}"
            )


def score_language(
    docs: DataFrame,
    train_on: Column | None = None,
    model: NgramConfig = NgramConfig(),
    text: str = "text",
) -> DataFrame:
    """Train a model on the rows matching ``train_on`` (default: all) and score every text.

    Tokens are whitespace-separated words with A-Z lowercased, followed by one end token. To train
    on one corpus and score another, union them and flag the training rows. Adds these columns:

    - ``n_tokens``, the token count, and ``n_known``, the count of in-vocabulary tokens;
    - ``train_tokens``, the number of training tokens, which is the same in all rows;
    - ``base_score``, the text's log10 probability under the add-one unigram distribution, which
      maps all out-of-vocabulary tokens to a single unknown token;
    - ``score``, its log10 probability under the model, and ``perplexity``.

    A null or empty text has only the end token, and texts are never truncated. A null ``train_on``
    is treated as false. Duplicate rows are each counted and get identical scores. With no training
    rows, every token is unknown and all scores are 0. Existing output columns are overwritten, and
    an empty DataFrame stays empty.
    """
    is_train = lit(True) if train_on is None else coalesce(train_on, lit(False))
    corpus = PartitionedCorpus(docs, text, is_train)
    topics: tuple[int, ...] = ()
    for _ in range(model.order):
        topics += (corpus.tally(partial(_count_next_order_ngrams, model, topics)),)
    mass_topic = corpus.tally(lambda block: _Ngrams(block, model, topics).arc_masses())

    def score_block(block: Block) -> list[np.ndarray]:
        ngrams = _Ngrams(block, model, topics)
        automaton, train_tokens = ngrams.automaton(block.totals(mass_topic)["total"])
        labels, offsets = ngrams.labels, ngrams.offsets
        n_tokens = np.diff(offsets)
        log_probs = segmented_sum(automaton.read(labels, ngrams.end), offsets)
        return [
            n_tokens,
            segmented_sum(ngrams.is_known, offsets),
            np.full(len(n_tokens), train_tokens),
            segmented_sum(automaton.root_weights(labels), offsets),
            log_probs,
            10 ** (-log_probs / n_tokens),
        ]

    counts_schema = "n_tokens long, n_known long, train_tokens long"
    return corpus.rewrite(
        score_block,
        f"{counts_schema}, base_score double, score double, perplexity double",
    )


@dataclass(frozen=True)
class BackoffAutomaton:
    """Automaton with log10-weighted arcs and failure arcs. The root has an arc for every label.

    ``arcs`` maps the key ``state << 32 | label`` to an arc index; the root's arc for a label is at
    index ``label - 1``. Each state depends on at most the last ``memory`` labels.
    """

    arcs: pd.Index
    arc_target: np.ndarray
    arc_weight: np.ndarray
    failure_target: np.ndarray
    failure_weight: np.ndarray
    memory: int

    def read(self, labels: np.ndarray, end_label: int) -> np.ndarray:
        """Return each label's weight, traversing from the state reached by ``end_label``.

        The sequence is split into lanes for vectorized processing. Each lane first replays the
        preceding ``memory`` labels, so it starts in the previous lane's final state.
        """
        n_lanes = -(-len(labels) // _TOKENS_PER_LANE)
        padding = self.memory, n_lanes * _TOKENS_PER_LANE - len(labels)
        padded = np.pad(labels, padding, constant_values=end_label)
        states = np.full(n_lanes, _ROOT)
        weights = np.empty((self.memory + _TOKENS_PER_LANE, n_lanes))
        for step in range(len(weights)):
            states, weights[step] = self.step(
                states, padded[step::_TOKENS_PER_LANE][:n_lanes]
            )
        return weights[self.memory :].T.ravel()[: len(labels)]

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Back off until each label matches an arc; return the target states and total weights."""
        arc_idx = labels - 1
        backoff_weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while (is_non_root := states != _ROOT).any():
            pending = pending[is_non_root]
            states = states[is_non_root]
            matches = self.arcs.get_indexer(
                states.astype(np.int64) << 32 | labels[pending]
            )
            arc_idx[pending[matches >= 0]] = matches[matches >= 0]
            pending = pending[matches < 0]
            states = states[matches < 0]
            backoff_weights[pending] += self.failure_weight[states]
            states = self.failure_target[states]
        return self.arc_target[arc_idx], backoff_weights + self.arc_weight[arc_idx]

    def root_weights(self, labels: np.ndarray) -> np.ndarray:
        """Return the unigram weight of each label."""
        return self.arc_weight[labels - 1]


@dataclass(frozen=True)
class _NgramLevel:
    """N-grams of a single order, sorted by key, with IDs starting at ``first``.

    ``example`` holds the end position of one occurrence of each n-gram. ``ending_at`` maps each
    token position to the index of the n-gram ending there, or -1 if the model has none.
    """

    first: int
    key: np.ndarray
    count: np.ndarray
    leads: np.ndarray
    is_state: np.ndarray
    example: np.ndarray
    ending_at: np.ndarray

    @property
    def numbers(self) -> slice:
        """This level's range in the n-gram ID space shared by all orders."""
        return slice(self.first, self.first + len(self.key))

    @cached_property
    def summed_states(self) -> np.ndarray:
        """Indices of the states whose arc counts must be aggregated across the corpus.

        A state seen once has a single arc with count 1, so its backoff mass is just the discount.
        """
        return np.flatnonzero(self.is_state & (self.count > 1))

    def by_token(self, ngram_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens that end an n-gram selected by ``ngram_mask``."""
        return np.append(ngram_mask, False).take(self.ending_at)


class _Ngrams:
    """The model's n-grams that occur in a block, for the orders counted so far in ``topics``.

    IDs are assigned by increasing order, starting at the root (the empty n-gram). A unigram's ID
    is its label. N-grams are recomputed on every pass, so arcs are built only for the automaton.
    """

    def __init__(self, block: Block, model: NgramConfig, topics: tuple[int, ...]):
        self._model = model
        words = block.texts.lower().words()
        self._tokens = np.insert(words.hashes(), words.offsets[1:], _END)
        self._trains = np.repeat(block.tags, words.counts + 1)
        self.offsets = sizes_to_offsets(words.counts + 1)
        self._levels: list[_NgramLevel] = []
        for topic in topics:
            self._grow(block.totals(topic))

    @cached_property
    def labels(self) -> np.ndarray:
        """The label of every token."""
        return self._levels[0].ending_at + self._levels[0].first

    @property
    def end(self) -> int:
        """The label of the end token, which also serves as the start-of-text state."""
        return self.labels[-1]

    @property
    def is_known(self) -> np.ndarray:
        """Whether each token is in the training vocabulary."""
        return self._levels[0].by_token(self._levels[0].count > 0)

    def next_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys and training counts of the next order's candidate n-grams."""
        end_positions, keys, _, inverse = self._candidates()
        return keys, np.bincount(
            inverse[self._trains[end_positions]], minlength=len(keys)
        )

    def arc_masses(self) -> tuple[np.ndarray, np.ndarray]:
        """Sum the discounted counts of the arcs this block owns, keyed by state.

        Also includes the block's contribution to the training token count and vocabulary size.
        Arc counts are scaled by the discount's denominator so their sums are exact.
        """
        unigrams = self._levels[0]
        masses = [[self._trains.sum(), (unigrams.leads & (unigrams.count > 0)).sum()]]
        for contexts, arcs in pairwise(self._levels):
            owned_idx = np.flatnonzero(arcs.leads)
            mass = np.zeros(len(contexts.key), np.int64)
            discounted_counts = (
                arcs.count[owned_idx] * DISCOUNT.denominator - DISCOUNT.numerator
            )
            np.add.at(
                mass,
                contexts.ending_at.take(arcs.example[owned_idx] - 1),
                discounted_counts,
            )
            masses.append(mass[contexts.summed_states])
        keys, sort_order = self._mass_keys()
        return keys[sort_order], np.concatenate(masses)[sort_order]

    def automaton(self, masses: np.ndarray) -> tuple[BackoffAutomaton, int]:
        """Return the automaton and training token count, given the aggregated ``arc_masses``."""
        masses_by_level = np.empty(len(masses), np.int64)
        masses_by_level[self._mass_keys()[1]] = masses
        split_points = np.cumsum(
            [2, *(len(level.summed_states) for level in self._levels)]
        )
        (train_tokens, vocab_size), *state_masses = np.split(
            masses_by_level, split_points
        )

        unigrams = self._levels[0]
        n_ngrams = self._levels[-1].numbers.stop
        arc_keys, (weight, failure_weight) = np.arange(n_ngrams), np.zeros(
            (2, n_ngrams)
        )
        target, failure_target = np.full((2, n_ngrams), _ROOT, np.int32)
        probs = (unigrams.count + 1) / (train_tokens + vocab_size + 1)
        weight[unigrams.numbers] = np.log10(probs)
        for (contexts, arcs), mass in zip(pairwise(self._levels), state_masses):
            summed_idx = contexts.summed_states
            backoff_mass = np.where(contexts.is_state, float(DISCOUNT), 1)
            backoff_mass[summed_idx] = (
                1 - mass / DISCOUNT.denominator / contexts.count[summed_idx]
            )
            failure_weight[contexts.numbers] = np.log10(backoff_mass)
            context_idx = contexts.ending_at.take(arcs.example - 1).astype(np.int64)
            suffix_idx = contexts.ending_at.take(arcs.example)
            discounted_probs = (arcs.count - float(DISCOUNT)) / contexts.count.take(
                context_idx
            )
            probs = discounted_probs + backoff_mass.take(context_idx) * probs.take(
                suffix_idx
            )
            weight[arcs.numbers] = np.log10(probs)
            arc_keys[arcs.numbers] = (
                context_idx + contexts.first
            ) << 32 | self.labels.take(arcs.example)
            failure_target[arcs.numbers] = suffix_idx + contexts.first
        for level in self._levels:
            target[level.numbers] = target.take(failure_target[level.numbers])
            state_ids = np.flatnonzero(level.is_state) + level.first
            target[state_ids] = state_ids
        automaton = BackoffAutomaton(
            arcs=pd.Index(arc_keys[1:], copy=False),
            arc_target=target[1:],
            arc_weight=weight[1:],
            failure_target=failure_target,
            failure_weight=failure_weight,
            memory=self._model.order - 1,
        )
        return automaton, train_tokens

    def _candidates(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the end positions of next-order n-grams and the ``distinct_hashes`` of their keys.

        An n-gram is no more frequent than its suffix, so it is skipped if the suffix has no arc.
        """
        if not self._levels:
            return np.arange(len(self._tokens)), *distinct_hashes(self._tokens)
        last_level = self._levels[-1]
        # Wrapping around is safe: the block's final end token is the context for its first token.
        follows_state = np.roll(last_level.by_token(last_level.is_state), 1)
        has_arc = last_level.by_token(last_level.count >= self._model.min_arc_count)
        end_positions = np.flatnonzero(follows_state & has_arc)
        context_keys = last_level.key.take(last_level.ending_at.take(end_positions - 1))
        return end_positions, *distinct_hashes(
            combine_hashes(context_keys, self._tokens.take(end_positions))
        )

    def _grow(self, totals: np.ndarray) -> None:
        """Add the next n-gram level, pruning infrequent candidates. Unigrams are never pruned."""
        order, model = len(self._levels) + 1, self._model
        end_positions, keys, first_idx, inverse = self._candidates()
        counts = np.ascontiguousarray(totals["total"])
        retained_idx = np.flatnonzero(
            counts >= (model.min_arc_count if order > 1 else 0)
        )
        level_idx = np.full(len(keys), -1, np.int32)
        level_idx[retained_idx] = np.arange(len(retained_idx), dtype=np.int32)
        ending_at = np.full(len(self._tokens), -1, np.int32)
        ending_at[end_positions] = level_idx.take(inverse)
        example_ends = end_positions.take(first_idx[retained_idx])
        counts = counts[retained_idx]
        is_owned = totals["leads"][retained_idx]
        is_state = (counts >= model.min_state_count) & (order < model.order)
        if order > 1:
            terminal_idx = ending_at[self.offsets[1:] - 1]
            is_state[terminal_idx[terminal_idx >= 0]] = False
        first_id = self._levels[-1].numbers.stop if self._levels else _ROOT + 1
        self._levels.append(
            _NgramLevel(
                first_id,
                keys[retained_idx],
                counts,
                is_owned,
                is_state,
                example_ends,
                ending_at,
            )
        )

    def _mass_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return keys for the corpus totals and each level's summed states, and their sort order."""
        state_keys = (level.key[level.summed_states] for level in self._levels)
        keys = np.concatenate(
            [np.array([_ALL_TOKENS, _VOCABULARY], np.uint64), *state_keys]
        )
        return keys, np.argsort(keys, kind="stable")


def _count_next_order_ngrams(
    model: NgramConfig, topics: tuple[int, ...], block: Block
) -> tuple[np.ndarray, np.ndarray]:
    return _Ngrams(block, model, topics).next_counts()
