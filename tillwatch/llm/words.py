"""Text feature extraction for the quality classifier: tokenization, quality signals and hashed features."""

import re
import unicodedata
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillwatch.llm.batches import sizes_to_offsets

# The most frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = (
    "the of and to in a is that for it as with was on be by at this are from",
    "le la les de des du un une et en est que qui dans pour pas par sur avec",
    "der die das und in den dem des von zu mit sich auf für ist im nicht ein eine als",
    "el la los las de del y en que un una es por con no su para al se",
)

SIGNALS = (
    "words",
    "plain_share",
    "symbol_share",
    "letterless_share",
    "capitals_share",
    "exclaimed_share",
    "sentence_share",
    "function_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_phrase_share",
)

# Character class bit flags. Whitespace has no bits set.
_LOWER, _UPPER, _DIGIT, _PAUSE, _STOP, _EXCLAMATION, _SYMBOL = (
    1 << bit for bit in range(7)
)
_CLASS_BITS = 7

# Code points beyond the first two Unicode planes are mostly ideographs, so they are clipped to the first one.
_MAX_CLASSIFIED_CODE_POINT = 0x20000

_PHRASE_WORDS = 4

# Characters are classified in chunks that end on a word boundary.
_TEXT_CHUNK_PATTERN = re.compile(r"(?s).{1,100000}\S*")

# Odd, well-mixed constant for multiplicative hashing: 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return 0
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    if character in "!！":
        return _EXCLAMATION
    if character in ".?。？।":
        return _STOP
    return _PAUSE if category[0] == "P" and character not in "#%&*@\\_{}" else _SYMBOL


def _combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    mixed = (left * _HASH_MULTIPLIER + right) * _HASH_MULTIPLIER
    return mixed ^ mixed >> 15


class CharacterTable:
    """Lookup tables from code point to character class and, for letters and digits, to lowercase code point."""

    def __init__(self):
        characters = list(map(chr, range(_MAX_CLASSIFIED_CODE_POINT + 1)))
        self.classes = np.array(
            [_classify_character(character) for character in characters], np.uint8
        )
        self.folded = np.array(
            [ord(character.lower()[0]) for character in characters], np.uint32
        )
        self.folded[self.classes & (_LOWER | _UPPER | _DIGIT) == 0] = 0
        _, self.function_words, *_ = self.read(" ".join(FUNCTION_WORDS))

    def read(self, text: str) -> tuple[np.ndarray, ...]:
        """Tokenize `text`, returning each word's offset, hash, first-character class and bitmask of the rest."""
        code_points = np.frombuffer(f"{text}\n".encode("utf-32-le"), np.uint32)
        classes = self.classes.take(code_points, mode="clip")
        folded = self.folded.take(code_points, mode="clip")
        starts = np.flatnonzero(np.diff(classes != 0, prepend=False))[::2]
        hashes = np.add.reduceat(
            _combine_hashes(folded, np.roll(folded, 1)) * (folded != 0),
            starts,
            dtype=np.uint32,
        )
        first_classes = classes[starts]
        classes[starts] = 0
        return starts, hashes, first_classes, np.bitwise_or.reduceat(classes, starts)


class WordBatch:
    """The words of a batch of texts as flat arrays. A word's `hash` ignores case and surrounding punctuation."""

    def __init__(self, texts: pa.Array, char_table: CharacterTable):
        strings = texts.fill_null("").to_pylist()
        text_starts = sizes_to_offsets([len(string) + 1 for string in strings])
        self._alphabet = char_table
        self.counts = np.zeros(len(strings), np.int64)
        chunk_results = []
        for chunk in _TEXT_CHUNK_PATTERN.finditer("\n".join([*strings, " "])):
            starts, *word_arrays = char_table.read(chunk[0])
            self.counts += np.diff(starts.searchsorted(text_starts - chunk.start()))
            chunk_results.append(word_arrays)
        self.hash, self.first, self.rest = map(np.concatenate, zip(*chunk_results))
        self.text = np.arange(len(strings)).repeat(self.counts)

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average the per-word `values` within each text. Texts with no words get 0."""
        means = np.zeros(len(self.counts))
        has_words = self.counts > 0
        means[has_words] = (
            np.add.reduceat(values, self._text_starts, dtype=np.float64)
            / self.counts[has_words]
        )
        return means

    @cached_property
    def _text_starts(self) -> np.ndarray:
        return sizes_to_offsets(self.counts)[:-1][self.counts > 0]

    def _previous(self, values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self._text_starts] = 0
        return shifted

    def _repeats(self, hashes: np.ndarray) -> np.ndarray:
        """Set one flag per duplicate hash in each text. Counts are exact, but which words are flagged is arbitrary."""
        return np.diff(np.sort(self.text << 32 | hashes), prepend=-1) == 0

    def _repetitions(self) -> dict[str, np.ndarray]:
        ngram_hashes = self.hash
        for _ in range(_PHRASE_WORDS - 1):
            ngram_hashes = _combine_hashes(self._previous(ngram_hashes), self.hash)
        return {
            "stutter_share": (self.hash == self._previous(self.hash))
            & (self.hash != 0),
            "repeated_word_share": self._repeats(self.hash),
            "repeated_phrase_share": self._repeats(ngram_hashes),
        }

    def signals(self) -> pa.StructArray:
        """Return each text's word count and the fraction of its words with each property in `SIGNALS`."""
        classes = self.first | self.rest
        has_letters = classes & (_LOWER | _UPPER) != 0
        flags = {
            "plain_share": has_letters
            & (classes & (_DIGIT | _SYMBOL) == 0)
            & (self.rest & _UPPER == 0),
            "symbol_share": classes & _SYMBOL != 0,
            "letterless_share": ~has_letters,
            "capitals_share": (self.rest & _UPPER != 0) & (classes & _LOWER == 0),
            "exclaimed_share": classes & _EXCLAMATION != 0,
            "sentence_share": classes & _STOP != 0,
            "function_share": np.isin(self.hash, self._alphabet.function_words),
            **self._repetitions(),
        }
        shares = [self.mean(flags[name]) for name in SIGNALS[1:]]
        return pa.StructArray.from_arrays(
            [self.counts.astype(np.float64), *shares], SIGNALS
        )

    def features(self, num_buckets: int) -> list[np.ndarray]:
        """Return each word's hash bucket per feature type: unigram, word shape, shape bigram and repetition."""
        shape = self.first.astype(np.uint32) << _CLASS_BITS | self.rest
        repetitions = self._repetitions()
        raw_features = (
            self.hash,
            shape,
            _combine_hashes(shape, self._previous(shape)),
            (self.first | self.rest) & (_SYMBOL | _EXCLAMATION) | self.rest & _UPPER,
            repetitions["stutter_share"],
            repetitions["repeated_phrase_share"],
        )
        return [
            _combine_hashes(values.astype(np.uint32), seed) % num_buckets
            for seed, values in enumerate(raw_features, 1)
        ]
