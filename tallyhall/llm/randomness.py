"""Statistical tests of whether a token was drawn uniformly at random from the alphabet of its encoding."""

import math
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

# Character classes that make up each encoding's alphabet, ordered from the smallest alphabet to the largest.
ENCODINGS = {
    "base16": (digits, "abcdef"),
    "base16_upper": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "base36_upper": (digits, ascii_uppercase),
    "base62": (ascii_uppercase, ascii_lowercase, digits),
    "base64": (ascii_uppercase, ascii_lowercase, digits + "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits + "-_"),
}
ALPHABETS = {name: "".join(classes) for name, classes in ENCODINGS.items()}
VALUES = {
    name: bytes.maketrans(alphabet.encode(), bytes(range(len(alphabet))))
    for name, alphabet in ALPHABETS.items()
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token.

    Return None if no encoding fits, or if the token uses a single character class, like a plain word or number.
    """
    chars = set(token)
    name = next(
        (name for name, alphabet in ALPHABETS.items() if chars.issubset(alphabet)), None
    )
    return (
        name
        if name
        and not any(chars.issubset(char_class) for char_class in ENCODINGS[name])
        else None
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Return the p-value for the null hypothesis that the token is random, combining all tests with Simes' method."""
    values = np.frombuffer(token.encode().translate(VALUES[encoding]), np.uint8)
    class_sizes = np.array([len(char_class) for char_class in ENCODINGS[encoding]])
    counts = np.bincount(values, minlength=class_sizes.sum())
    p_values = (
        symbol_uniformity_p_value(counts),
        class_uniformity_p_value(counts, class_sizes),
        runs_p_value(values >= len(counts) / 2),
        serial_correlation_p_value(values, len(counts)),
    )
    return min(
        len(p_values) * p_value / rank
        for rank, p_value in enumerate(sorted(p_values), 1)
    )


def symbol_uniformity_p_value(counts: np.ndarray) -> float:
    """Run a chi-squared test on symbol frequencies.

    Most symbols never occur in a short token, so the null distribution is matched to the exact first three moments.
    """
    total, dof = int(counts.sum()), len(counts) - 1
    statistic = float(counts @ counts) * len(counts) / total - total
    variance = 2 * dof * (total - 1) / total
    third_moment = 4 * dof * (total - 1) * (2 * total + dof - 5) / total**2
    effective_dof = 8 * variance**3 / third_moment**2
    return _chi_squared_tail(
        effective_dof + (statistic - dof) * math.sqrt(2 * effective_dof / variance),
        effective_dof,
    )


def class_uniformity_p_value(counts: np.ndarray, class_sizes: np.ndarray) -> float:
    """Run a chi-squared test on digit, uppercase and lowercase frequencies, which has power even for short tokens."""
    observed = np.add.reduceat(counts, np.cumsum(class_sizes) - class_sizes)
    expected = counts.sum() * class_sizes / class_sizes.sum()
    return _chi_squared_tail(
        float(((observed - expected) ** 2 / expected).sum()), len(class_sizes) - 1
    )


def runs_p_value(is_high: np.ndarray) -> float:
    """Test whether the token switches between the two halves of the alphabet too rarely or too often."""
    num_pairs = len(is_high) - 1
    return _two_sided_p_value(
        (np.count_nonzero(is_high[1:] != is_high[:-1]) - num_pairs / 2)
        / math.sqrt(num_pairs / 4)
    )


def serial_correlation_p_value(values: np.ndarray, alphabet_size: int) -> float:
    """Test for lag-1 autocorrelation between symbol values."""
    centred = values - (alphabet_size - 1) / 2
    return _two_sided_p_value(
        float(centred[1:] @ centred[:-1])
        / ((alphabet_size**2 - 1) / 12)
        / math.sqrt(len(values) - 1)
    )


def _two_sided_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))


def _chi_squared_tail(statistic: float, dof: float) -> float:
    """Return the chi-squared upper tail probability using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return (
        math.erfc(
            ((max(statistic, 0) / dof) ** (1 / 3) - 1 + variance)
            / math.sqrt(2 * variance)
        )
        / 2
    )
