"""Byte-pair encoding as a lazily determinized finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair (Berglund and
van der Merwe, *Formalizing BPE tokenization*, 2023). This defines a nondeterministic transducer that consumes a token's
bytes and emits the token if it can follow the previous one. The subset construction makes it deterministic: a state is
the set of active hypotheses, each with its pending tokens, and a token is emitted as soon as all hypotheses agree on
it. The lookahead is bounded by the merge rules, regardless of the input.

The state space is too large to precompute, so arcs are built on demand.
"""

from __future__ import annotations

from itertools import pairwise

from landgauge.errors import ParameterError

# Maximum number of cached arcs (about 400 bytes each). At this limit the cache is cleared and rebuilt on demand.
MAX_ARCS = 200_000

# The pending tokens and the bytes consumed so far for the current token.
Hypothesis = tuple[tuple[int, ...], bytes]

# One step in a token's merge history: the rank of the next merge, and the first and last subtokens before that merge.
MergeStep = tuple[int, int, int]

_START_STATE = 0
_INFINITE_RANK = 1 << 32


class MergeTransducer:
    """BPE encoder equivalent to repeatedly merging the lowest-ranked adjacent pair, leftmost first."""

    def __init__(self, ranks: dict[bytes, int], max_arcs: int = MAX_ARCS) -> None:
        self._histories = compile_merges(ranks)
        self._merges = {
            steps[-2][1:]: token
            for token, steps in self._histories.items()
            if len(steps) > 1
        }
        self._tokens = {
            token_bytes: rank
            for token_bytes, rank in ranks.items()
            if rank in self._histories
        }
        self._prefixes = {
            token_bytes[:size]
            for token_bytes in self._tokens
            for size in range(1, len(token_bytes))
        }
        self._max_arcs = max_arcs
        self._arcs: dict[int, tuple[tuple[int, ...], int]] = {}
        self._guesses: list[tuple[Hypothesis, ...]] = []
        self._states: dict[tuple[Hypothesis, ...], int] = {}
        self._forget()

    def encode(self, data: bytes) -> list[int]:
        """Encode a complete input into token IDs."""
        tokens, state = self.feed(data)
        tokens += self.held_back(state)
        return tokens

    def feed(self, data: bytes, state: int = _START_STATE) -> tuple[list[int], int]:
        """Consume ``data`` and return the finalized tokens and the new state, which is valid until the next call."""
        tokens: list[int] = []
        arcs = self._arcs
        for byte in data:
            emitted, state = arcs.get(state << 8 | byte) or self._add_arc(state, byte)
            tokens += emitted
        return tokens, state

    def held_back(self, state: int) -> tuple[int, ...]:
        """Return the pending tokens to emit at end of input, from the only hypothesis at a token boundary."""
        return self._guesses[state][-1][0]

    def _add_arc(self, state: int, byte: int) -> tuple[tuple[int, ...], int]:
        hypotheses = self._guesses[state]
        symbol = bytes((byte,))
        if len(self._arcs) >= self._max_arcs:
            self._forget()
            state = self._state(hypotheses)
        next_hypotheses, completed = [], None
        for pending, prefix in hypotheses:
            prefix += symbol
            if prefix in self._prefixes:
                next_hypotheses.append((pending, prefix))
            if completed is None and (token := self._tokens.get(prefix)) is not None:
                if not pending or self._may_follow(pending[-1], token):
                    completed = (*pending, token)
        common_len = len(completed)
        for pending, _ in next_hypotheses:
            while pending[:common_len] != completed[:common_len]:
                common_len -= 1
        next_hypotheses.append((completed, b""))
        arc = completed[:common_len], self._state(
            tuple(
                [(pending[common_len:], prefix) for pending, prefix in next_hypotheses]
            )
        )
        self._arcs[state << 8 | byte] = arc
        return arc

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether ``right`` can follow ``left`` in a valid encoding.

        Replays both merge histories and rejects the pair if a merge across the token boundary would take priority.
        """
        left_steps = iter(self._histories[left])
        right_steps = iter(self._histories[right])
        (left_rank, _, left_last), (right_rank, right_first, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_rank = self._merges.get((left_last, right_first), _INFINITE_RANK)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_rank, right_first, _ = next(right_steps)
            elif left_rank < _INFINITE_RANK:
                left_rank, _, left_last = next(left_steps)
            else:
                return True

    def _state(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        state = self._states.setdefault(hypotheses, len(self._guesses))
        if state == len(self._guesses):
            self._guesses.append(hypotheses)
        return state

    def _forget(self) -> None:
        for cache in (self._arcs, self._guesses, self._states):
            cache.clear()
        self._state((((), b""),))


def compile_merges(ranks: dict[bytes, int]) -> dict[int, tuple[MergeStep, ...]]:
    """Return the merge history of each token that is reachable by applying BPE to its own bytes."""
    if any(bytes((byte,)) not in ranks for byte in range(256)):
        raise ParameterError(
            "A byte-level vocabulary must have a token for each of the 256 bytes."
        )
    histories = {}
    for token_bytes, rank in ranks.items():
        parts, steps = [
            token_bytes[index : index + 1] for index in range(len(token_bytes))
        ], []
        while True:
            pair_ranks = [
                ranks.get(left + right, _INFINITE_RANK)
                for left, right in pairwise(parts)
            ]
            min_rank = min(pair_ranks, default=_INFINITE_RANK)
            steps.append((min_rank, ranks[parts[0]], ranks[parts[-1]]))
            if min_rank == _INFINITE_RANK:
                break
            index = pair_ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        if len(parts) == 1:
            histories[rank] = tuple(steps)
    return histories
