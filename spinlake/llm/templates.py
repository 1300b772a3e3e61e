"""Convert texts to sliding word windows in which numbers, names and units are replaced by typed placeholders.

"Tom walks 5 miles" and "Ana walks 12 km" both normalise to "NAME walks NUMBER UNIT". Case and punctuation are
ignored. Names are detected only by capitalisation, which is lost in an uppercased or lowercased copy, so every text
has two variants: one with placeholders for names and one with names as ordinary words.
"""

from typing import NamedTuple

import numpy as np

from spinlake.llm.arrays import (
    RaggedArray,
    chain,
    code_points,
    hash_runs,
    reduce_sliding_windows,
    window_starts,
)
from spinlake.llm.characters import (
    DIGIT,
    IDEOGRAPH,
    LETTER,
    LOWER,
    UPPER,
    classify,
    to_lowercase,
)

WORD, NUMBER, NAME, UNIT, PRONOUN = range(5)

# English words with a fixed type. The WORD entries often start sentences and are not names even when capitalised.
_UNIT_NOUNS = """centimeter centimetre meter metre kilometer kilometre yard mile gram kilogram ounce pound ton liter
    litre gallon cup second minute hour day week month year cent dollar euro rupee degree"""
_VOCABULARY = {
    NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
        seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million""",
    UNIT: "mm cm m km ft foot feet inch inches mg g kg lb lbs oz ml l mph kph percent yen "
    + " ".join(f"{unit} {unit}s" for unit in _UNIT_NOUNS.split()),
    PRONOUN: "he she him her his hers himself herself",
    WORD: """a after an at calculate compute each find for given how if in it on suppose the then there they this
        what when where which who why""",
}


class Tokens(NamedTuple):
    """Word hashes grouped by text, with each word's type and whether it follows another without punctuation."""

    hashes: RaggedArray
    types: np.ndarray
    continues: np.ndarray


class Windows(NamedTuple):
    """The windows of one text variant. ``slots`` holds the hash of each word replaced by a placeholder, else 0."""

    hashes: np.ndarray
    starts: RaggedArray
    slots: RaggedArray


def build_template_windows(texts: list[str], width: int) -> list[Windows]:
    """Return sliding windows of ``width`` words, with and without name placeholders."""
    tokens = tokenize(texts)
    without_names = tokens._replace(
        types=np.where(tokens.types == NAME, WORD, tokens.types)
    )
    return [_build_windows(tokens, width), _build_windows(without_names, width)]


def tokenize(texts: list[str]) -> Tokens:
    """Split texts into runs of letters, runs of digits (allowing inner periods and commas), and single ideographs."""
    codepoints, bounds = code_points([f"\n{text}\n" for text in texts])
    classes = classify(codepoints)
    is_digit = classes == DIGIT
    is_digit[1:-1] |= (
        is_digit[:-2]
        & is_digit[2:]
        & ((codepoints[1:-1] == ord(".")) | (codepoints[1:-1] == ord(",")))
    )
    is_word_char = is_digit | (classes & LETTER > 0)
    is_mergeable = is_word_char & (classes != IDEOGRAPH)
    is_continuation = np.zeros_like(is_word_char)
    is_continuation[1:] = (
        is_mergeable[1:] & is_mergeable[:-1] & (is_digit[1:] == is_digit[:-1])
    )
    starts = np.flatnonzero(is_word_char & ~is_continuation)
    hashes = hash_runs(to_lowercase(codepoints, classes), is_word_char, starts)

    is_title_case = (classes[starts] == UPPER) & (classes[starts + 1] == LOWER)
    types = np.where(is_digit[starts], NUMBER, np.where(is_title_case, NAME, WORD))
    vocab_indices = _KNOWN_HASHES.searchsorted(hashes).clip(max=len(_KNOWN_HASHES) - 1)
    types = np.where(
        _KNOWN_HASHES[vocab_indices] == hashes, _KNOWN_TYPES[vocab_indices], types
    )
    follows_word = (
        np.isin(codepoints[starts - 1], (ord(" "), ord("-"))) & is_word_char[starts - 2]
    )
    return Tokens(RaggedArray(hashes, starts.searchsorted(bounds)), types, follows_word)


def _build_windows(tokens: Tokens, width: int) -> Windows:
    # Merge adjacent names or numbers, so that "New York" and "twenty-five" are one placeholder each.
    is_mergeable = (tokens.types == NUMBER) | (tokens.types == NAME)
    run_starts = np.flatnonzero(
        ~(is_mergeable & tokens.continues & (tokens.types == np.roll(tokens.types, 1)))
    )
    word_hashes = np.add.reduceat(tokens.hashes.values, run_starts)
    types = tokens.types[run_starts]
    is_slot = types != WORD
    slots = RaggedArray(
        word_hashes * is_slot, np.searchsorted(run_starts, tokens.hashes.bounds)
    )
    starts = window_starts(slots, width)

    hashes = reduce_sliding_windows(
        np.where(is_slot, types.astype(np.uint64), word_hashes), width, chain
    )[starts.values]
    # A window that is mostly placeholders would match any table of numbers, so require an exact word match.
    slot_cumsum = np.concatenate([[0], np.cumsum(is_slot)])
    is_generic = (
        3 * (slot_cumsum[starts.values + width] - slot_cumsum[starts.values])
        > 2 * width
    )
    hashes[is_generic] = reduce_sliding_windows(
        word_hashes[starts.values[is_generic] + np.arange(width)[:, None]], width, chain
    )[0]
    return Windows(hashes, starts, slots)


def _get_vocabulary_lookup() -> tuple[np.ndarray, np.ndarray]:
    type_by_word = {
        word: word_type
        for word_type, words in _VOCABULARY.items()
        for word in words.split()
    }
    codepoints, bounds = code_points(list(type_by_word))
    hashes = hash_runs(codepoints, np.ones(len(codepoints), bool), bounds[:-1])
    order = np.argsort(hashes)
    return hashes[order], np.array(list(type_by_word.values()))[order]


_KNOWN_HASHES, _KNOWN_TYPES = _get_vocabulary_lookup()
