"""Byte-level BPE merges as a finite-state transducer from bytes to token ids.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, re-encoded in
isolation, yields the same two tokens. A nondeterministic transducer can therefore walk the token
trie and try each token boundary, accepting only such pairs. A deterministic state is the set of
candidate tokenizations that are still viable, and tokens are emitted as soon as all candidates
share them. This needs only bounded lookahead: see Berglund and van der Merwe, "Formalizing BPE
Tokenization" (2023).

The full deterministic transducer would be huge, so states are built lazily as input reaches them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from itertools import pairwise

Tokens = tuple[int, ...]


class _State(dict):
    """Transition table mapping each input byte to the emitted tokens and the next state.

    ``pending`` holds the bytes read but not yet emitted. ``last`` represents all candidate
    tokenizations by storing the last token of each prefix of those bytes. ``final`` is emitted if
    the input ends in this state.
    """

    __slots__ = ("pending", "last", "final", "_follow")

    def __init__(
        self, pending: bytes, last: Tokens, final: Tokens, follow: Callable
    ) -> None:
        self.pending = pending
        self.last = last
        self.final = final
        self._follow = follow

    def __missing__(self, byte: int) -> tuple[Tokens, _State]:
        transition = self[byte] = self._follow(self, byte)
        return transition


class MergeTransducer:
    """Single-pass, left-to-right BPE encoder that caches at most ``max_states`` states.

    ``ranks`` maps each token to its id. The adjacent pair that produces the smallest id is merged
    first, with ties going to the leftmost pair.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_states: int = 170_000) -> None:
        self._ranks = ranks
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._unfinished = {token[:n] for token in ranks for n in range(len(token))}
        self._max_states = max_states
        self._new_state = partial(_State, follow=self._follow)
        self._start = self._new_state(b"", (), ())
        self._states: dict[bytes, _State] = {}

    def encode(self, piece: bytes) -> list[int]:
        """Encode ``piece`` as token ids. A piece in the vocabulary maps directly to its id."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids, state = [], self._start
        for byte in piece:
            emitted, state = state[byte]
            ids += emitted
        ids += state.final
        return ids

    def _follow(self, state: _State, byte: int) -> tuple[Tokens, _State]:
        pending = state.pending + bytes((byte,))
        last_tokens = (*state.last, self._last_token(pending, state.last))

        # Backtrack from every possible start of an unfinished token to a common token boundary.
        ends = {
            end for end in range(len(pending) + 1) if pending[end:] in self._unfinished
        }
        while len(ends) > 1:
            ends.remove(end := max(ends))
            ends.add(end - len(self._spellings[last_tokens[end - 1]]))
        (boundary,) = ends

        remaining = pending[boundary:]
        candidates = last_tokens[boundary:]
        if remaining not in self._states:
            self._make_room()
            self._states[remaining] = self._new_state(
                remaining, candidates, self._trace_back(candidates)
            )
        return self._trace_back(last_tokens[:boundary]), self._states[remaining]

    def _last_token(self, pending: bytes, last_tokens: Tokens) -> int:
        """Find the unique token that ends ``pending`` and does not merge with its predecessor."""
        return next(
            token
            for start in range(len(pending))
            if (token := self._ranks.get(pending[start:])) is not None
            and self._is_stable((last_tokens[start - 1], token) if start else (token,))
        )

    def _trace_back(self, last_tokens: Tokens) -> Tokens:
        """Reconstruct an encoding by backtracking through the last token of each prefix."""
        tokens, end = [], len(last_tokens)
        while end:
            tokens.append(last_tokens[end - 1])
            end -= len(self._spellings[tokens[-1]])
        return tuple(reversed(tokens))

    def _make_room(self) -> None:
        if len(self._states) >= self._max_states:
            for table in (self._start, *self._states.values(), self._states):
                table.clear()

    def _is_stable(self, tokens: Tokens) -> bool:
        """Check whether re-encoding the bytes of one or two tokens yields the same tokens."""
        token_bytes = [self._spellings[token] for token in tokens]
        parts = [bytes((byte,)) for byte in b"".join(token_bytes)]
        while merges := [
            (self._ranks[left + right], i)
            for i, (left, right) in enumerate(pairwise(parts))
            if left + right in self._ranks
        ]:
            i = min(merges)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == token_bytes
