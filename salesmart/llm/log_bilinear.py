"""A log-bilinear model of which class of words follows which, trained by noise-contrastive estimation.

A class is a frequent word or a group of rarer ones. The model gives class ``w`` after class ``c`` the score
``contexts[c] . targets[w] + bias[w]``. It learns to tell the pairs of neighbours counted in a corpus from pairs whose
second class is drawn at random by frequency, so training needs no sums over the vocabulary. The counts are
those of the whole corpus, and the noise enters by its expected value and not by samples.
"""

from __future__ import annotations

import numpy as np


def train(counts: np.ndarray, size: int = 32, noise: float = 10.0, steps: int = 250, rate: float = 0.03, seed: int = 3) -> np.ndarray:
    """log10 probabilities (context x class) from ``counts`` of neighbouring classes; each row sums to 1.

    The scores are normalised at the end by one product of matrices and a sum for each context.
    """
    n, total = len(counts), counts.sum()
    draw = np.random.RandomState(seed)
    unigram = ((counts.sum(0) + 0.5) / (total + 0.5 * n)).astype(np.float32)
    # Contexts weigh by the root of their frequency, so that rare ones are learned in as many steps.
    seen = counts.sum(1, keepdims=True).astype(np.float32)
    weight = np.sqrt(seen) / max(1.0, np.sqrt(seen).sum())
    data = counts.astype(np.float32) / np.maximum(seen, 1) * weight
    random = noise * weight * unigram
    level = np.log(noise * unigram)
    weights = [draw.normal(0, 0.1, (n, size)).astype(np.float32), draw.normal(0, 0.1, (n, size)).astype(np.float32), np.log(unigram)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for t in range(1, steps + 1):
        contexts, targets, bias = weights
        is_data = 1 / (1 + np.exp(np.clip(level - contexts @ targets.T - bias, -30, 30)))
        slope = (data + random) * is_data - data
        for k, g in enumerate((slope @ targets, slope.T @ contexts, slope.sum(0))):
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            step = rate * min(1.0, 2 * (1 - t / (steps + 1)))
            weights[k] = weights[k] - step * (first[k] / (1 - 0.9**t)) / (np.sqrt(second[k] / (1 - 0.99**t)) + 1e-10)
    contexts, targets, bias = (w.astype(np.float64) for w in weights)
    scores = contexts @ targets.T + bias
    scores -= scores.max(1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.log(10)
