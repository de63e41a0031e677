"""Feature hashing for text: words, frequent stems and surface statistics."""

import string
import zlib

import numpy as np

from hazecast.llm.texts import plain_words

# Stems hash to the upper half, so that model fitting prefers a whole word to equivalent stems.
_HASH_BITS = 22
_HALF_HASH_SPACE = 2**_HASH_BITS
HASH_SPACE = 2 * _HALF_HASH_SPACE
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Stems are a word's 4- to 7-byte prefixes. They generalize to word forms absent from labeled data.
# They are thresholded on relative frequency, so that one occurrence doesn't flag a long text.
_STEM_MASKS = np.array([[2 ** (8 * length) - 1] for length in (4, 5, 6, 7)], np.uint64)
_STEM_THRESHOLDS = np.array([0.002, 0.008])

# Each ratio activates one binary feature for every threshold that it exceeds.
_RATIO_THRESHOLDS = np.array(
    [0.02, 0.04, 0.07, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.65, 0.8]
)
_RATIO_NAMES = (
    "capitals",
    "digits",
    "symbols",
    "stutter",
    "repeated pairs",
    "repeated lines",
    "short",
)
_THRESHOLD_FEATURES = np.array(
    [
        [
            zlib.crc32(f"{name} > {threshold}".encode())
            for threshold in _RATIO_THRESHOLDS
        ]
        for name in _RATIO_NAMES
    ],
    np.uint64,
)
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(".,'\"-")))
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in charset for byte in range(256)]
        for charset in (string.ascii_uppercase, string.digits, _SYMBOLS)
    ],
    float,
)


def text_features(text: str) -> np.ndarray:
    """Return the sorted, distinct feature IDs of the full ``text``, below :data:`HASH_SPACE`."""
    words = plain_words(text)
    word_hashes = np.fromiter(map(zlib.crc32, words), np.uint64)
    text_bytes = np.frombuffer(text.encode(), np.uint8)
    lines = [line for line in text.splitlines() if line]
    bigrams = np.sort(word_hashes[:-1] << 32 | word_hashes[1:])
    ratios = [
        *_BYTE_CLASSES
        @ np.bincount(text_bytes, minlength=256)
        / max(len(text_bytes), 1),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1])
        / max(len(word_hashes), 1),
        np.count_nonzero(bigrams[1:] == bigrams[:-1]) / max(len(word_hashes), 1),
        1 - len(set(lines)) / len(lines) if lines else 0,
        1 / (1 + len(word_hashes)),
    ]
    ratio_hashes = _THRESHOLD_FEATURES[np.array(ratios)[:, None] > _RATIO_THRESHOLDS]
    hashes = np.concatenate(
        [
            word_hashes % _HALF_HASH_SPACE,
            ratio_hashes % _HALF_HASH_SPACE,
            _stem_features(words) + _HALF_HASH_SPACE,
        ]
    )
    features = np.sort(hashes.astype(np.int32))
    return features[np.append(True, features[1:] != features[:-1])]


def _stem_features(words: list[bytes]) -> np.ndarray:
    """Return a hash for each stem and each threshold that its frequency in ``words`` exceeds."""
    prefixes = np.array(words, "S8").view("<u8") & _STEM_MASKS
    stems, counts = np.unique(prefixes[prefixes > _STEM_MASKS >> 8], return_counts=True)
    stem_idx, threshold_idx = np.nonzero(
        counts[:, None] > _STEM_THRESHOLDS * len(words)
    )
    hashes = stems[stem_idx] * _GOLDEN_RATIO
    return (
        (hashes ^ hashes >> 32) + threshold_idx.astype(np.uint64)
    ) * _GOLDEN_RATIO >> 64 - _HASH_BITS
