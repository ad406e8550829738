"""Batch Viterbi segmentation that reuses computation across words with common prefixes.

A unigram model scores each transition by its piece. A BPE model has no such scores, but its segmentation
is the only one in which every pair of adjacent pieces, when encoded in isolation, yields the same two
pieces (Berglund and van der Merwe, 2023). A BPE transition therefore scores 0 for such a pair and
negative infinity otherwise, so the best path is exactly the result of applying the merges.
"""

import math
from collections.abc import Callable, Iterable
from functools import partial

from rowmend.llm.vocabulary import BPE, NORMAL, Vocabulary

# A unigram model scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_MAX_CACHE_SIZE = 1_000_000


class MemoizedDict(dict):
    """A dictionary that computes missing values from their keys and caches them."""

    __slots__ = ("_compute", "endings")

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value


class Segmenter:
    """Splits words into pieces. An out-of-vocabulary character becomes its own piece."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._scores = {
            vocabulary.pieces[piece_id]: vocabulary.scores[piece_id]
            for piece_id in vocabulary.ids_of_type(NORMAL)
        }
        self._prefixes = {
            piece[:end] for piece in self._scores for end in range(1, len(piece) + 1)
        }
        self._unknown_score = min(self._scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._step_score = (
            self._merge_score if vocabulary.model_type == BPE else self._piece_score
        )
        self._forget()

    def segment(self, words: Iterable[str]) -> tuple[list[str], list[int]]:
        """Return a flat list of pieces, in reverse order within each word, and each word's end offset in that list.

        Sorted input amounts to a depth-first traversal of the words' trie. ``path`` runs from the root to the
        current node and holds, per character, the automaton state, the best score and the best path's last piece.
        """
        if self._n_remembered > _MAX_CACHE_SIZE:
            self._forget()
        path = [(self._states[""], 0.0, "")]
        prev_word = ""
        pieces = []
        word_ends = []
        for word in words:
            depth = 0
            for char, prev_word_char in zip(word, prev_word):
                if char != prev_word_char:
                    break
                depth += 1
            del path[depth + 1 :]
            state = path[-1][0]
            for character in word[depth:]:
                state, best_score = state[character], -math.inf
                for back_offset, piece, transition_scores in state.endings:
                    _, score, prev_piece = path[back_offset]
                    score += transition_scores[prev_piece]
                    if score > best_score:
                        best_score, best_piece = score, piece
                        if score == 0:
                            break
                path.append((state, best_score, best_piece))
            end, prev_word = len(word), word
            while end:
                piece = path[end][2]
                pieces.append(piece)
                end -= len(piece)
            word_ends.append(len(pieces))
        return pieces, word_ends

    def _forget(self) -> None:
        self._states = MemoizedDict(self._state)
        self._steps_to = MemoizedDict(
            lambda piece: MemoizedDict(partial(self._step_score, piece))
        )
        self._n_remembered = 0

    def _state(self, matched: str) -> MemoizedDict:
        """Build the Aho-Corasick state reached after reading ``matched``, with the pieces that end there."""
        state = MemoizedDict(partial(self._next_state, matched))
        suffixes = [matched[start:] for start in range(len(matched))]
        ending_pieces = [
            piece for piece in suffixes if piece in self._scores or len(piece) == 1
        ]
        state.endings = [
            (-len(piece), piece, self._steps_to[piece]) for piece in ending_pieces
        ]
        return state

    def _next_state(self, matched: str, character: str) -> MemoizedDict:
        self._n_remembered += 1
        matched += character
        while len(matched) > 1 and matched not in self._prefixes:
            matched = matched[1:]
        return self._states[matched]

    def _piece_score(self, piece: str, prev_piece: str) -> float:
        self._n_remembered += 1
        return self._scores.get(piece, self._unknown_score)

    def _merge_score(self, piece: str, prev_piece: str) -> float:
        self._n_remembered += 1
        symbols = list(prev_piece + piece)
        get_score = self._scores.get
        neg_inf = -math.inf
        pair_scores = [
            get_score(left + right, neg_inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        while pair_scores and (best_score := max(pair_scores)) > neg_inf:
            i = pair_scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del pair_scores[i]
            if i:
                pair_scores[i - 1] = get_score(symbols[i - 1] + symbols[i], neg_inf)
            if i < len(pair_scores):
                pair_scores[i] = get_score(symbols[i] + symbols[i + 1], neg_inf)
        return (
            0.0
            if symbols == ([prev_piece, piece] if prev_piece else [piece])
            else neg_inf
        )
