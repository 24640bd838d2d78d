r"""Regex-free pre-tokenization: split texts into the pieces within which byte-level BPE applies merges.

The pieces are the matches of `'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`.

Each code point is assigned a character class, refined by lookahead, and a small finite-state machine over the classes
marks where pieces start. Each class defines a state transition function. Because function composition is associative,
all states can be computed with a vectorized prefix scan instead of a per-character loop.
"""

from __future__ import annotations

import sys
from enum import IntEnum
from functools import cache

import numpy as np
import tiktoken

from quickhook.llm.texts import STARTS_CODE_POINT, TextBatch

# LAST_* is whitespace followed by non-whitespace. QUOTE_n is an apostrophe that starts an n-letter contraction.
CharClass = IntEnum(
    "Kind", "OTHER LETTER NUMBER BLANK LAST_BLANK LAST_SPACE QUOTE_1 QUOTE_2", start=0
)

# LEAD follows a piece's leading space. SUFFIX_n expects n more letters of a contraction.
ScannerState = IntEnum(
    "State", "CLOSED LEAD OTHERS LETTERS NUMBERS BLANKS SUFFIX_1 SUFFIX_2", start=0
)

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def code_point_kinds() -> np.ndarray:
    """Return the character class of every code point, using tiktoken's Unicode version since Python's may be older."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    class_table = np.full(sys.maxunicode + 1, CharClass.OTHER, np.uint8)
    for char_class, pattern in (
        (CharClass.LETTER, r"\p{L}"),
        (CharClass.NUMBER, r"\p{N}"),
        (CharClass.BLANK, r"\s"),
    ):
        encoding = tiktoken.Encoding(
            char_class.name,
            pat_str=pattern,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        class_table[_code_points(bytes(encoding.encode_ordinary(all_chars)))] = (
            char_class
        )
    return class_table


def pretokenize(
    texts: TextBatch, class_table: np.ndarray
) -> tuple[TextBatch, np.ndarray]:
    """Split `texts` into pieces covering every byte. Return the pieces and each text's offsets into them."""
    char_offsets = np.flatnonzero(STARTS_CODE_POINT.take(texts.data))
    is_text_start = np.zeros(len(char_offsets) + 1, bool)
    is_text_start[np.searchsorted(char_offsets, texts.bounds)] = True
    classes = _classify_code_points(
        _code_points(texts.data.tobytes()), class_table, is_text_start
    )
    is_piece_start = STARTS_PIECE.take(
        _states_before(classes, is_text_start[:-1]) * np.uint8(len(CharClass)) + classes
    )
    piece_offsets = np.append(char_offsets[is_piece_start], len(texts.data))
    return TextBatch(texts.data, piece_offsets), np.searchsorted(
        piece_offsets, texts.bounds
    )


def _code_points(utf8: bytes) -> np.ndarray:
    return np.frombuffer(utf8.decode().encode("utf-32-le"), "<u4")


def _classify_code_points(
    code_points: np.ndarray, class_table: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    classes = class_table.take(code_points)
    is_whitespace = classes == np.uint8(CharClass.BLANK)
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    classes[last_whitespace] = np.where(
        code_points[last_whitespace] == ord(" "),
        CharClass.LAST_SPACE,
        CharClass.LAST_BLANK,
    )
    quote_positions = np.flatnonzero(code_points == ord("'"))
    for contraction in CONTRACTIONS:
        matches = quote_positions
        for offset, letter in enumerate(contraction, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        classes[matches] = (
            CharClass.QUOTE_1 if len(contraction) == 1 else CharClass.QUOTE_2
        )
    return classes


def _states_before(classes: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Compute the scanner state before each character with a recursive-doubling prefix scan.

    The scan stops once all composed transition functions are constant, which takes only a few characters of context.
    """
    transitions = EFFECT.take(classes)
    transitions[is_text_start] = THEN[ScannerState.CLOSED, transitions[is_text_start]]
    stride = 1
    while transitions.max(initial=0) >= len(ScannerState):
        transitions[stride:] = THEN.take(
            transitions[:-stride] * np.uint16(len(THEN)) + transitions[stride:]
        )
        stride *= 2
    previous_states = np.roll(transitions, 1)
    previous_states[is_text_start] = ScannerState.CLOSED
    return previous_states


def _transition(
    state: ScannerState, char_class: CharClass
) -> tuple[ScannerState, bool]:
    """Return the next state and whether the character starts a new piece."""
    if char_class == CharClass.LETTER and state in (
        ScannerState.SUFFIX_1,
        ScannerState.SUFFIX_2,
    ):
        return (
            ScannerState.CLOSED
            if state == ScannerState.SUFFIX_1
            else ScannerState.SUFFIX_1
        ), False
    if char_class in (CharClass.QUOTE_1, CharClass.QUOTE_2) and state not in (
        ScannerState.LEAD,
        ScannerState.OTHERS,
    ):
        return (
            ScannerState.SUFFIX_1
            if char_class == CharClass.QUOTE_1
            else ScannerState.SUFFIX_2
        ), True
    if char_class in (CharClass.LAST_SPACE, CharClass.LAST_BLANK):
        return (
            ScannerState.LEAD
            if char_class == CharClass.LAST_SPACE
            else ScannerState.CLOSED
        ), True
    if char_class == CharClass.BLANK:
        return ScannerState.BLANKS, state != ScannerState.BLANKS
    next_state = {
        CharClass.LETTER: ScannerState.LETTERS,
        CharClass.NUMBER: ScannerState.NUMBERS,
    }.get(char_class, ScannerState.OTHERS)
    return next_state, state not in (next_state, ScannerState.LEAD)


def _build_transition_tables() -> tuple[np.ndarray, np.ndarray]:
    """Assign an ID to every transition function a character sequence can produce. Constant ones use their state's ID.

    Returns the function ID for each character class, and a composition table where [f, g] applies f and then g.
    """

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    class_transitions = [
        tuple(_transition(state, char_class)[0] for state in ScannerState)
        for char_class in CharClass
    ]
    functions = list(
        dict.fromkeys(
            [
                *[(state,) * len(ScannerState) for state in ScannerState],
                *class_transitions,
            ]
        )
    )
    for function in functions:
        functions += sorted(
            {
                compose(function, transition) for transition in class_transitions
            }.difference(functions)
        )
    composition_table = [
        [functions.index(compose(first, second)) for second in functions]
        for first in functions
    ]
    return np.array(
        [functions.index(transition) for transition in class_transitions], np.uint8
    ), np.array(composition_table, np.uint8)


EFFECT, THEN = _build_transition_tables()
STARTS_PIECE = np.array(
    [
        [_transition(state, char_class)[1] for char_class in CharClass]
        for state in ScannerState
    ]
)
