"""Vectorized fuzzy lookup of words in a lexicon, within a maximum edit distance.

Each word has a bit-parallel Levenshtein automaton whose state is one bitmask per edit count: bit i is set if the
input so far is within that many edits of the word's first i characters (Wu and Manber, 1992). The automata for all
words traverse the lexicon's trie together, and each is pruned from a branch as soon as it has no active states.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfledger.llm.batches import byte_view, expand_ranges

MAX_TERM_LENGTH = 60
WORDS_PER_TRAVERSAL = 1 << 15


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term. Short terms resemble too many other words to allow any edits."""
    return 0 if len(term) < 4 else 1 if len(term) < 9 else 2


@dataclass
class _Node:
    """Trie node. ``max_edits`` is the subtree's largest edit limit; ``terms`` lists (index, limit) for terms ending here."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    max_edits: int = 0
    terms: list[tuple[int, int]] = field(default_factory=list)


class FuzzyLexicon:
    """A trie of terms, each with its own maximum edit distance.

    ``stems`` holds the indices of terms that only need to match a prefix of a word.
    """

    def __init__(
        self,
        terms: Sequence[str],
        max_edits: Sequence[int],
        stems: Collection[int] = (),
    ):
        self._root = _Node()
        self._stems = frozenset(stems)
        self._longest = MAX_TERM_LENGTH if stems else 0
        for term_idx, (term, edits) in enumerate(zip(terms, max_edits, strict=True)):
            if not 0 < len(term) <= MAX_TERM_LENGTH - edits:
                raise ValueError(
                    f"With its edits a term has 1 to {MAX_TERM_LENGTH} characters, unlike {term!r}."
                )
            path = [self._root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _Node()))
            for node in path:
                node.max_edits = max(node.max_edits, edits)
            path[-1].terms.append((term_idx, edits))
            self._longest = max(self._longest, len(term) + edits)

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (-1 if none) and edit distance. Ties go to the first term."""
        best_matches = np.full(len(words), np.iinfo(np.int64).max)
        lengths = pc.utf8_length(words).to_numpy()
        candidates = np.flatnonzero(lengths <= self._longest)
        for start in range(0, len(candidates), WORDS_PER_TRAVERSAL):
            chunk = candidates[start : start + WORDS_PER_TRAVERSAL]
            best_matches[chunk] = self._walk(
                words.take(chunk), lengths[chunk].astype(np.int64)
            )
        edits, term_indices = np.divmod(best_matches, 1 << 32)
        is_match = edits <= self._root.max_edits
        return np.where(is_match, term_indices, -1), np.where(is_match, edits, 0)

    def _walk(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Traverse the trie and return the smallest ``edits << 32 | term_idx`` accepted by each word's automaton."""
        code_points = np.frombuffer(
            byte_view(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        word_indices = np.repeat(np.arange(len(words)), lengths)
        position_bits = 2 << expand_ranges(0, lengths)
        mask_cache, final_bits = {}, 1 << lengths
        valid_bits = 2 * final_bits - 1

        def get_char_masks(char: str) -> np.ndarray:
            if char not in mask_cache:
                positions = np.flatnonzero(code_points == ord(char))
                mask_cache[char] = np.zeros(len(words), np.int64)
                np.add.at(
                    mask_cache[char], word_indices[positions], position_bits[positions]
                )
            return mask_cache[char]

        best_matches = np.full(len(words), np.iinfo(np.int64).max)
        initial_states = [
            valid_bits & (2 << edits) - 1 for edits in range(self._root.max_edits + 1)
        ]
        stack = [(self._root, np.arange(len(words)), initial_states)]
        while stack:
            node, active_words, states = stack.pop()
            for term_idx, max_edits in node.terms:
                accept_masks = (valid_bits if term_idx in self._stems else final_bits)[
                    active_words
                ]
                for edits, state in enumerate(states[: max_edits + 1]):
                    accepted = active_words[state & accept_masks != 0]
                    best_matches[accepted] = np.minimum(
                        best_matches[accepted], edits << 32 | term_idx
                    )
            valid_masks = valid_bits[active_words]
            for char, child in node.children.items():
                next_states = _advance_edit_states(
                    states[: child.max_edits + 1],
                    get_char_masks(char)[active_words],
                    valid_masks,
                )
                if len(remaining := next_states[-1].nonzero()[0]):
                    stack.append(
                        (
                            child,
                            active_words[remaining],
                            [state[remaining] for state in next_states],
                        )
                    )
        return best_matches


def _advance_edit_states(
    states: list[np.ndarray], char_masks: np.ndarray, valid_masks: np.ndarray
) -> list[np.ndarray]:
    """Advance the automata by one character: a match, or a deletion, substitution or insertion costing one edit."""
    next_states = [states[0] << 1 & char_masks]
    for state, fewer_edits_state in zip(states[1:], states):
        next_states.append(
            (
                state << 1 & char_masks
                | fewer_edits_state
                | (fewer_edits_state | next_states[-1]) << 1
            )
            & valid_masks
        )
    return next_states
