"""Vectorised character classification and lowercasing for arrays of code points."""

import unicodedata

import numpy as np

# Bit flags, so that a word's classes can be ORed together. Caseless letters and combining marks count as lowercase.
SPACE, LOWER, UPPER, IDEOGRAPH, DIGIT, STOP, PUNCTUATION, SYMBOL = (
    np.uint8(1 << bit) for bit in range(8)
)
LETTER = LOWER | UPPER | IDEOGRAPH

# Sentence-ending and other prose punctuation. Dashes, brackets and typographic quotes are matched by Unicode category.
_TERMINAL_PUNCTUATION = ".!?…。！？؟।"
_NON_TERMINAL_PUNCTUATION = ",;:'\"¿¡，、；：،"

# Covers the first two Unicode planes. Nearly all higher characters are ideographs, like the table's last entry.
_TABLE_SIZE = 0x20001


def _classify_character(character: str) -> np.uint8:
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        return UPPER
    if category[0] in "LM":
        is_cjk = 0x3040 <= ord(character) <= 0x9FFF or ord(character) >= 0x20000
        return IDEOGRAPH if is_cjk else LOWER
    if category == "Nd":
        return DIGIT
    if character in _TERMINAL_PUNCTUATION:
        return STOP
    if character in _NON_TERMINAL_PUNCTUATION or category in (
        "Pd",
        "Ps",
        "Pe",
        "Pi",
        "Pf",
    ):
        return PUNCTUATION
    return SPACE if character.isspace() else SYMBOL


_CHARACTER_CLASSES = np.array(
    [_classify_character(chr(code_point)) for code_point in range(_TABLE_SIZE)],
    np.uint8,
)
_UPPERCASE_CODE_POINTS = np.flatnonzero(_CHARACTER_CLASSES == UPPER).astype(np.uint32)
_LOWERCASE_CODE_POINTS = np.array(
    [ord(chr(code_point).lower()[0]) for code_point in _UPPERCASE_CODE_POINTS],
    np.uint32,
)


def classify(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point."""
    return _CHARACTER_CLASSES.take(code_points, mode="clip")


def to_lowercase(code_points: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Return a copy of ``code_points`` with uppercase letters converted to lowercase."""
    upper_indices = np.flatnonzero(classes == UPPER)
    lowercased = code_points.copy()
    lowercased[upper_indices] = _LOWERCASE_CODE_POINTS[
        _UPPERCASE_CODE_POINTS.searchsorted(code_points[upper_indices])
    ]
    return lowercased
