"""Naive reference implementations that the operators are tested against."""

import re
import string
from collections import Counter

import numpy as np
import xxhash

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER if lower else {})
    )


def sliding_windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def simhash(text, width=3):
    words = split_words(text, lower=True)
    shingles = sliding_windows(words, min(width, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def component_labels(fingerprints, max_distance):
    """Label each fingerprint with the smallest index in its connected component.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``.
    """
    labels = {}
    for root in range(len(fingerprints)):
        queue = [] if root in labels else [root]
        labels.setdefault(root, root)
        for node in queue:
            for other, value in enumerate(fingerprints):
                if (
                    other not in labels
                    and ((value ^ fingerprints[node]) % 2**64).bit_count()
                    <= max_distance
                ):
                    labels[other] = root
                    queue.append(other)
    return [labels[node] for node in range(len(fingerprints))]


def remove_repeated_windows(texts, width):
    documents = [split_words(text) for text in texts]
    counts = Counter(
        window for words in documents for window in sliding_windows(words, width)
    )
    deduplicated = []
    for words in documents:
        repeated_starts = [
            start
            for start, window in enumerate(sliding_windows(words, width))
            if counts[window] > 1
        ]
        removed_positions = {
            pos for start in repeated_starts for pos in range(start, start + width)
        }
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in removed_positions]
        )
    return deduplicated


def assert_gradients_match_finite_differences(template_weights, loss_fn, gradient_fn):
    """Check analytic gradients against central differences at random weights, along one random direction per tensor."""
    rng, eps = np.random.default_rng(0), 1e-7
    weights = {
        name: rng.normal(0, 0.2, value.shape)
        for name, value in template_weights.items()
    }
    analytic_grads = gradient_fn(weights)
    for name, value in weights.items():
        direction = rng.normal(size=value.shape)
        loss_plus, loss_minus = (
            loss_fn(weights | {name: value + sign * eps * direction})
            for sign in (1, -1)
        )
        np.testing.assert_allclose(
            (analytic_grads[name] * direction).sum(),
            (loss_plus - loss_minus) / (2 * eps),
            1e-4,
            err_msg=name,
        )
