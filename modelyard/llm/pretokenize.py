r"""Vectorized pre-tokenization for byte-level BPE.

The pieces (pre-tokens) are the matches of the standard split pattern,

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Shifted comparisons encode the pattern's lookahead as one symbol per code point, which reduces the pattern to an
eight-state finite automaton. Each symbol defines a state transition function, and function composition is
associative, so a prefix scan computes the state at every position of every text at once.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from modelyard.llm import ragged
from modelyard.llm.characters import BLANK, LETTER, OTHER, class_table

# Suffixes that can follow the apostrophe in a contraction.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Symbols 0 to 3 are the character classes. A text's first symbol is offset by _SYMBOLS, which resets the state.
_LEADING_SPACE, _LAST_BLANK, _SHORT_CONTRACTION, _LONG_CONTRACTION, _SYMBOLS = range(
    4, 9
)
# States 0 to 3 mean "inside a run of that character class".
_BETWEEN, _AFTER_SPACE, _ONE_LETTER_LEFT, _TWO_LETTERS_LEFT, _STATES = range(4, 9)


class _Automaton(NamedTuple):
    """Lookup tables over the IDs of all transition functions that a sequence of symbols can produce."""

    function_of: np.ndarray
    composed: np.ndarray
    begins_piece: np.ndarray


def piece_offsets(texts: pa.Array) -> np.ndarray:
    """Return the byte offsets of all pieces in ``texts``. These include the offset of every text."""
    data, _ = ragged.unpack(texts)
    symbols = _classify_symbols(*ragged.code_points(texts))
    automaton = _build_automaton()
    prefix_transitions = _prefix_scan(
        automaton.function_of.take(symbols), automaton.composed
    )
    is_piece_start = np.ones(len(symbols), bool)
    is_piece_start[1:] = _table_lookup(
        automaton.begins_piece, prefix_transitions[:-1], symbols[1:]
    )
    boundary_mask = np.append(~ragged.is_continuation_byte(data), True)
    boundary_mask[boundary_mask.copy()] = np.append(is_piece_start, True)
    return np.flatnonzero(boundary_mask)


def _classify_symbols(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    symbols = class_table().take(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[offsets] = True

    is_blank = symbols == BLANK
    last_blanks = np.flatnonzero(is_blank[:-1] & ~is_blank[1:] & ~is_text_start[1:-1])
    symbols[last_blanks] = np.where(
        code_points[last_blanks] == ord(" "), _LEADING_SPACE, _LAST_BLANK
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for shift, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + shift]]
            matches = matches[code_points[matches + shift] == ord(letter)]
        symbols[matches] = _SHORT_CONTRACTION if len(suffix) == 1 else _LONG_CONTRACTION
    symbols[is_text_start[:-1]] += _SYMBOLS
    return symbols


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether ``symbol`` starts a new piece."""
    if symbol >= _SYMBOLS:
        return _step(_BETWEEN, symbol - _SYMBOLS)
    if symbol == LETTER and state in (_ONE_LETTER_LEFT, _TWO_LETTERS_LEFT):
        return (_BETWEEN if state == _ONE_LETTER_LEFT else _ONE_LETTER_LEFT), False
    if symbol in (_LEADING_SPACE, _LAST_BLANK):
        return (_AFTER_SPACE if symbol == _LEADING_SPACE else _BETWEEN), True
    if symbol in (_SHORT_CONTRACTION, _LONG_CONTRACTION):
        if state in (OTHER, _AFTER_SPACE):
            return OTHER, False
        return (
            _ONE_LETTER_LEFT if symbol == _SHORT_CONTRACTION else _TWO_LETTERS_LEFT
        ), True
    return symbol, state not in (symbol, _AFTER_SPACE)


@cache
def _build_automaton() -> _Automaton:
    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    symbols = range(2 * _SYMBOLS)
    symbol_transitions = [
        tuple(_step(state, symbol)[0] for state in range(_STATES)) for symbol in symbols
    ]
    ids: dict[tuple, int] = {}
    worklist = list(symbol_transitions)
    while worklist:
        transition = worklist.pop()
        if transition not in ids:
            ids[transition] = len(ids)
            worklist += [compose(transition, second) for second in symbol_transitions]
    return _Automaton(
        np.array([ids[transition] for transition in symbol_transitions], np.uint16),
        np.array(
            [[ids[compose(first, second)] for second in ids] for first in ids],
            np.uint16,
        ),
        np.array(
            [
                [_step(transition[_BETWEEN], symbol)[1] for symbol in symbols]
                for transition in ids
            ]
        ),
    )


def _prefix_scan(transitions: np.ndarray, composition_table: np.ndarray) -> np.ndarray:
    """Compose the transitions up to each position: combine adjacent pairs, recurse, then fill in even positions."""
    result = transitions.copy()
    if len(transitions) > 1:
        result[1::2] = _prefix_scan(
            _table_lookup(composition_table, transitions[:-1:2], transitions[1::2]),
            composition_table,
        )
        result[2::2] = _table_lookup(
            composition_table, result[1:-1:2], transitions[2::2]
        )
    return result


def _table_lookup(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return table.take(rows * table.shape[1] + columns)
