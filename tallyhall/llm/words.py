"""Tokenize and hash batches of texts without allocating a Python object per token."""

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhall.llm.arrays import (
    lengths_to_offsets,
    mix64,
    concat_ranges,
    find_run_offsets,
)

WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
SPACE = ord(" ")
# Tokens are read eight bytes at a time, so the buffer needs padding after the last one.
PADDING = b" " * 8
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
LONG_WORD_BYTES = 32

WHITESPACE_TO_SPACE = bytes(
    SPACE if byte in WHITESPACE_BYTES else byte for byte in range(256)
).lower()
PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
)

# Character weights, in twelfths of a word. A word has about one and a half ideographs, three kana or four letters.
WHOLE_WORD = 12
IDEOGRAPH = 8
KANA = 4
LETTER = 3
SIGN = 0
UNSPACED_BLOCKS = {
    # Split only on punctuation and symbols: Tibetan, Ethiopic, and East Asian punctuation and full-width forms.
    WHOLE_WORD: (
        (0x0F00, 0x0FFF),
        (0x1360, 0x1368),
        (0x3000, 0x303F),
        (0xFE10, 0xFE6F),
        (0xFF00, 0xFFEF),
    ),
    # Han and Yi.
    IDEOGRAPH: (
        (0x3005, 0x3007),
        (0x3400, 0xA48F),
        (0xF900, 0xFAFF),
        (0x20000, 0x323AF),
    ),
    # Hiragana, katakana and bopomofo.
    KANA: ((0x3040, 0x312F), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)),
    # Thai, Lao, Myanmar, Khmer, the Tai scripts, Balinese and Javanese.
    LETTER: (
        (0x0E00, 0x0EFF),
        (0x1000, 0x109F),
        (0x1780, 0x17FF),
        (0x1950, 0x1B7F),
        (0xA980, 0xAADF),
    ),
}


def _build_char_weight_table() -> tuple[np.ndarray, np.ndarray]:
    """Return run-length encoded character weights: the first code point and the weight of each run."""
    table = np.full(sys.maxunicode + 1, WHOLE_WORD, np.uint8)
    for weight, blocks in UNSPACED_BLOCKS.items():
        for first, last in blocks:
            is_delimiter = [
                unicodedata.category(chr(code_point))[0] in "PSZ"
                for code_point in range(first, last + 1)
            ]
            table[first : last + 1] = np.where(is_delimiter, SIGN, weight)
    starts = find_run_offsets(table)[:-1]
    return starts, table[starts]


RUN_STARTS, RUN_TWELFTHS = _build_char_weight_table()


@dataclass(frozen=True)
class TokenizedTexts:
    """Tokens for a batch of texts, in order. Text ``i`` has the tokens ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each token, or of its first ``max_bytes`` bytes."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        uint64_view = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        hashes = mix64(
            uint64_view[self.starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")
        ) + lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = uint64_view[self.starts[pending] + offset] & LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for token_index in pending:
            start = self.starts[token_index]
            hashes[token_index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + lengths[token_index]]
            )
        return hashes

    def spelled(self, start_indices: np.ndarray, n: int) -> pa.StringArray:
        """Return the n-grams beginning at the tokens in ``start_indices`` as space-separated strings."""
        token_indices = (start_indices[:, None] + np.arange(n)).ravel()
        # Include the trailing space for every token except the last of each n-gram.
        lengths = self.lengths[token_indices] + np.tile(
            np.arange(n) < n - 1, len(start_indices)
        )
        data = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[token_indices], lengths)
        ]
        offsets = lengths_to_offsets(lengths)[::n].astype(np.int32)
        return pa.StringArray.from_buffers(
            len(start_indices), pa.py_buffer(offsets), pa.py_buffer(data)
        )

    def twelfths(self) -> np.ndarray:
        """Return the weight of each ``tokenize_multilingual`` token, in twelfths of a word."""
        return _char_weights_at(np.frombuffer(self.data, np.uint8), self.starts)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a padded buffer of newline-terminated texts and their offsets in it."""
    encoded_texts = to_utf8_bytes(texts)
    return b"\n".join([*encoded_texts, PADDING]), lengths_to_offsets(
        [len(text) + 1 for text in encoded_texts]
    )


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and lowercase A-Z. Punctuation stays attached to its token."""
    data, offsets = concat_texts(texts)
    return _split_on_spaces(data.translate(WHITESPACE_TO_SPACE), offsets)


def tokenize_clauses(
    texts: pa.Array, delimiters: bytes
) -> tuple[TokenizedTexts, np.ndarray]:
    """Like ``tokenize_whitespace``, but also split on ``delimiters`` and flag tokens in the same clause as the next."""
    data, offsets = concat_texts(texts)
    delimited = data.translate(bytes.maketrans(delimiters, b"\n" * len(delimiters)))
    tokens = _split_on_spaces(delimited.translate(WHITESPACE_TO_SPACE), offsets)
    continues_clause = np.ones(len(tokens.starts) + 1, bool)
    continues_clause[
        np.searchsorted(
            tokens.starts,
            np.flatnonzero(np.frombuffer(delimited, np.uint8) == ord("\n")),
        )
    ] = False
    return tokens, continues_clause[1:]


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split into lowercased runs of letters and digits in any script."""
    buffer, offsets = _normalize_to_bytes(texts)
    return _split_on_spaces(buffer.tobytes(), offsets)


def tokenize_multilingual(texts: pa.Array) -> TokenizedTexts:
    """Like ``tokenize_alphanumeric``, but split scripts without spaces into characters and drop their punctuation.

    Alphabets such as Thai produce overlapping bigrams instead, since single letters would match by chance.
    """
    buffer, offsets = _normalize_to_bytes(texts)
    multibyte_starts = np.flatnonzero(buffer >= 0xE0)
    weights = _char_weights_at(buffer, multibyte_starts)
    char_sizes = 3 + (buffer[multibyte_starts] >= 0xF0)
    if (weights == WHOLE_WORD).all():
        return _split_on_spaces(buffer.tobytes(), offsets)
    buffer[
        concat_ranges(multibyte_starts[weights == SIGN], char_sizes[weights == SIGN])
    ] = SPACE
    is_boundary = np.diff(buffer != SPACE, prepend=False)
    is_boundary[multibyte_starts[weights != WHOLE_WORD]] = is_boundary[
        (multibyte_starts + char_sizes)[weights != WHOLE_WORD]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    letter_starts = multibyte_starts[weights == LETTER]
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    bigram_starts = letter_starts[:-1][np.diff(letter_starts) == 3]
    lengths[np.searchsorted(starts, bigram_starts)] = 6
    is_token = (buffer[starts] != SPACE) & ~np.isin(
        starts, np.setdiff1d(bigram_starts + 3, bigram_starts)
    )
    return TokenizedTexts(
        buffer.tobytes(),
        starts[is_token],
        lengths[is_token],
        np.searchsorted(starts[is_token], offsets),
    )


def _normalize_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = concat_texts(pc.utf8_lower(_repair_utf8(texts)))
    buffer = np.frombuffer(data.translate(PUNCTUATION_TO_SPACE), np.uint8).copy()
    # In UTF-8, Latin-1 symbols start with C2, and typographic spaces, dashes and quotes with E2 80.
    symbol_starts = np.flatnonzero(buffer == 0xC2)
    punct_starts = np.flatnonzero(buffer == 0xE2)
    punct_starts = punct_starts[buffer[punct_starts + 1] == 0x80]
    buffer[
        np.concatenate(
            (
                symbol_starts,
                symbol_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            )
        )
    ] = SPACE
    return buffer, offsets


def _char_weights_at(buffer: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the weight, in twelfths of a word, of the UTF-8 character at each offset in ``starts``."""
    first, second, third, fourth = (
        buffer[starts + offset].astype(np.int32) for offset in range(4)
    )
    code_points = (first & 0x0F) << 12 | (second & 0x3F) << 6 | third & 0x3F
    code_points = np.where(first >= 0xF0, code_points << 6 | fourth & 0x3F, code_points)
    return np.where(
        first >= 0xE0,
        RUN_TWELFTHS[np.searchsorted(RUN_STARTS, code_points, "right") - 1],
        WHOLE_WORD,
    )


def _repair_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 sequences, which Spark does not reject, with U+FFFD."""
    try:
        texts.validate(full=True)
        return texts
    except pa.ArrowInvalid:
        encoded_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [
                None if text is None else text.decode(errors="replace")
                for text in encoded_texts
            ],
            pa.string(),
        )


def _split_on_spaces(data: bytes, text_offsets: np.ndarray) -> TokenizedTexts:
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
    )
    starts = np.ascontiguousarray(boundaries[::2])
    return TokenizedTexts(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, text_offsets)
    )
