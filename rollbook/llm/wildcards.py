r"""Match texts against many wildcard patterns at once using a Shift-And automaton.

Every state of every pattern is one bit in a bit vector (Baeza-Yates and Gonnet, "A New Approach to
Text Searching", 1992). Each input byte advances all states with a shift and two masks. There is no
backtracking, so the cost is the text length times the number of machine words, for any content.

A pattern must match the whole text. ``*`` matches any sequence of characters except ``/``, ``**``
any sequence, and ``?`` one character except ``/``. ``[a-z0-9]`` matches one of the listed ASCII
characters and ``[!a-z]`` any unlisted character except ``/``. ``\`` escapes the next character.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from rollbook.llm.words import to_byte_buffer

# The masks take 64 bytes per state, so an automaton is never larger than 64 MB.
MAX_STATES = 2**20
# Machine words of state updated per batch, kept small enough to fit in the CPU cache.
_WORDS_PER_BATCH = 2**15

_ALL_BYTES = frozenset(range(256))
_SEGMENT_BYTES = _ALL_BYTES - {ord("/")}
_CONTINUATION_BYTES = frozenset(range(0x80, 0xC0))
_TOKEN_PATTERN = re.compile(r"\*\*|\\.|\[(?!!\])(?:\\.|[^\]\\])+\]|.", re.DOTALL)
_CHAR_RANGE_PATTERN = re.compile(r"\\?(.)(?:-\\?(.))?", re.DOTALL)


def escape_pattern(text: str) -> str:
    """Return a pattern that matches ``text`` literally."""
    return re.sub(r"[*?\[\\]", r"\\\g<0>", text)


class WildcardAutomaton:
    """A multi-pattern Shift-And matcher.

    Raises ``ValueError`` if a pattern is malformed or the total state count exceeds ``MAX_STATES``.
    """

    def __init__(self, patterns: Sequence[str]):
        chains = [_compile_states(pattern) for pattern in patterns]
        states = [state for chain in chains for state in chain]
        if len(states) > MAX_STATES:
            raise ValueError(
                f"the patterns have {len(states)} states; at most {MAX_STATES} fit"
            )
        self.words = len(states) // 64 + 1
        # Per-byte masks: states entered from the preceding state, and states with a self-loop.
        self._enters, self._stays = np.zeros((2, 256, self.words), np.uint64)
        for index, state in enumerate(states):
            bit = np.uint64(1 << index % 64)
            self._enters[list(state.entered_by), index // 64] |= bit
            self._stays[list(state.kept_by), index // 64] |= bit
        sizes = np.array([len(chain) for chain in chains], np.int64)
        self._last_states = sizes.cumsum() - 1
        self._initial = self._mask(self._last_states - sizes + 1)
        self._accepting = self._mask(self._last_states)

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of each text's first matching pattern, or -1. Nulls count as empty."""
        data, offsets = to_byte_buffer(texts)
        lengths = np.diff(offsets)
        matches = np.full(len(texts), -1)
        longest_first = np.argsort(-lengths)
        batch_size = max(1, _WORDS_PER_BATCH // self.words)
        for start in range(0, len(texts), batch_size):
            batch = longest_first[start : start + batch_size]
            accepted = (
                self._read(data, offsets[batch], lengths[batch]) & self._accepting
            )
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(batch)), word_index]
            lowest_set_bit = np.frexp((bits & -bits).astype(float))[1] - 1
            pattern_index = np.searchsorted(
                self._last_states, 64 * word_index + lowest_set_bit
            )
            matches[batch] = np.where(bits != 0, pattern_index, -1)
        return matches

    def _read(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Scan texts in lockstep and return their final states. Texts must be sorted longest first."""
        states = np.tile(self._initial, (len(starts), 1))
        for offset, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            current = states[:num_active]
            byte = data[starts[:num_active] + offset]
            shifted = current << np.uint64(1)
            shifted[:, 1:] |= current[:, :-1] >> np.uint64(63)
            current &= self._stays[byte]
            current |= shifted & self._enters[byte]
        return states

    def _mask(self, indices: np.ndarray) -> np.ndarray:
        bits = np.zeros(64 * self.words, bool)
        bits[indices] = True
        return np.packbits(bits, bitorder="little").view("<u8")


@dataclass
class _State:
    entered_by: frozenset[int] = field(default_factory=frozenset)
    kept_by: frozenset[int] = field(default_factory=frozenset)


def _compile_states(pattern: str) -> list[_State]:
    """Compile a pattern into states, turning each star into a self-loop on the preceding state.

    No byte enters the initial state, so one pattern's last bit never carries into the next pattern.
    """
    states = [_State()]
    for token in _TOKEN_PATTERN.findall(pattern):
        if token in ("[", "\\"):
            raise ValueError(f"{pattern!r} has an unfinished {token}")
        if token in ("*", "**"):
            states[-1].kept_by = (
                _ALL_BYTES if token == "**" else max(states[-1].kept_by, _SEGMENT_BYTES)
            )
        elif token == "?" or token.startswith("["):
            # Enter on a character's first byte, then loop on its UTF-8 continuation bytes.
            states.append(_State(_first_bytes(token), _CONTINUATION_BYTES))
        else:
            states += [_State(frozenset([byte])) for byte in token[-1].encode()]
    return states


def _first_bytes(token: str) -> frozenset[int]:
    if not token.isascii():
        raise ValueError(f"{token} may only list ASCII characters")
    negated = token == "?" or token.startswith("[!")
    ranges = _CHAR_RANGE_PATTERN.findall(token[1 + negated : -1])
    class_bytes = frozenset(
        n for low, high in ranges for n in range(ord(low), ord(high or low) + 1)
    )
    return (
        _SEGMENT_BYTES - _CONTINUATION_BYTES - class_bytes if negated else class_bytes
    )
