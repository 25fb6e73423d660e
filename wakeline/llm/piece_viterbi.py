"""Segment a character stream into pieces using a Viterbi search that does not buffer the whole stream.

For each character boundary, the search stores the last piece of the best path to it, which doubles as the
backpointer. The maximum piece length limits how many recent boundaries can still be extended. Once the paths to all
of them converge on one boundary, the pieces before it are final and are emitted.

For a unigram model, the best path maximises the sum of scores. BPE scores are merge priorities, so summing them would
produce different IDs from those the model was trained with. For BPE, the search instead finds the unique path on
which every pair of adjacent pieces, when re-encoded in isolation, yields the same two pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise
from sys import intern

_CACHE_SIZE = 1 << 16
_NEG_INF = float("-inf")

# SentencePiece scores an unknown character as the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


class StreamingViterbi:
    """Streaming segmenter. ``scores`` maps pieces to scores, which are BPE merge priorities if ``merging`` is true."""

    def __init__(self, scores: Mapping[str, float], merging: bool):
        self.scores, self.merging = scores, merging
        self.longest = max(map(len, scores), default=1)
        self.unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self.unfinished = {""} | {
            piece[:length] for piece in scores for length in range(len(piece))
        }
        self.advance = lru_cache(_CACHE_SIZE)(self._advance)
        self.may_follow = lru_cache(_CACHE_SIZE)(self._may_follow)

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the best path's pieces soon after they become final. Each unknown character is a separate piece."""
        last_pieces = [""]
        path_scores = [0.0]
        window = ""
        next_check = self.longest
        for character in characters:
            window, candidates = self.advance(window + character)
            if self.merging:
                best_score = 0.0
                for piece in candidates:
                    if len(piece) == 1 or self.may_follow(
                        last_pieces[-len(piece)], piece
                    ):
                        break
            else:
                candidate_scores = [
                    path_scores[-len(c)] + self.scores.get(c, self.unknown_score)
                    for c in candidates
                ]
                best_score = max(candidate_scores)
                piece = candidates[candidate_scores.index(best_score)]
            last_pieces.append(piece)
            path_scores.append(best_score)

            if len(last_pieces) > next_check:
                boundary = self._meeting_point(last_pieces, window)
                yield from _backtrack(last_pieces, boundary)
                del last_pieces[:boundary], path_scores[:boundary]
                # Back off exponentially when paths do not converge, e.g. in a long run of one character.
                next_check = 2 * len(last_pieces) + self.longest
        yield from _backtrack(last_pieces, len(last_pieces) - 1)

    def _advance(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix that is a proper prefix of a piece, and the pieces ending here, longest first."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        window = next(suffix for suffix in suffixes if suffix in self.unfinished)
        # Intern the strings, since the same few recur in most cache entries.
        return intern(window), tuple(
            intern(suffix)
            for suffix in suffixes
            if suffix in self.scores or len(suffix) == 1
        )

    def _meeting_point(self, last_pieces: list[str], window: str) -> int:
        """Return the latest boundary shared by all paths that can still be extended."""
        window_start = len(last_pieces) - 1 - len(window)
        frontier = {
            window_start + start
            for start in range(len(window) + 1)
            if window[start:] in self.unfinished
        }
        while len(frontier) > 1:
            latest = max(frontier)
            frontier.remove(latest)
            frontier.add(latest - len(last_pieces[latest]))
        return frontier.pop()

    def _may_follow(self, left: str, right: str) -> bool:
        """Check whether BPE on ``left + right`` (highest score first, then leftmost) yields the same two pieces."""
        symbols = list(left + right)
        get_score = self.scores.get
        priorities = [
            get_score(first + second, _NEG_INF) for first, second in pairwise(symbols)
        ]
        while priorities and (max_priority := max(priorities)) > _NEG_INF:
            index = priorities.index(max_priority)
            symbols[index] += symbols.pop(index + 1)
            del priorities[index]
            if index > 0:
                priorities[index - 1] = get_score(
                    symbols[index - 1] + symbols[index], _NEG_INF
                )
            if index < len(priorities):
                priorities[index] = get_score(
                    symbols[index] + symbols[index + 1], _NEG_INF
                )
        return symbols == ([left, right] if left else [right])


def _backtrack(last_pieces: list[str], boundary: int) -> list[str]:
    path = []
    while boundary:
        path.append(last_pieces[boundary])
        boundary -= len(path[-1])
    return path[::-1]
