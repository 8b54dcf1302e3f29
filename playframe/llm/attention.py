"""Forward and backward passes of one causal self-attention layer in NumPy, run by each task on batches of windows.

The leading positions of a window only provide context. Each remaining position attends to itself and to earlier
positions, and predicts the class of the next token.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Logits are clipped to this magnitude, so softmax is numerically stable without a pass to subtract the maximum.
_LOGIT_LIMIT = 30.0
# Adding the scale to a float32's bit pattern multiplies its value by about e. The second constant is 1.0's bit pattern.
_EXPONENT_SCALE = 2**23 / math.log(2)
_FLOAT32_ONE_BITS = 127.0 * 2**23


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. Windows of `window` tokens start `stride` apart, overlapping by `window - stride` tokens."""

    width: int = 8
    window: int = 16
    stride: int = 12
    classes: int = 32

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "The stride must be positive and no longer than the window"
            )
        if self.width % 2:
            raise ValueError("The width must be even")


class Weights(NamedTuple):
    """Model parameters. With a single head, the query and key projections reduce to their product, `query_key`."""

    embedding: np.ndarray
    query_key: np.ndarray
    distance_bias: np.ndarray
    value: np.ndarray
    output: np.ndarray
    class_bias: np.ndarray

    @classmethod
    def initial(
        cls, config: ModelConfig, vocab_size: int, class_priors: np.ndarray, seed: int
    ) -> "Weights":
        """Initialise weights that roughly predict the class priors and attend mostly to nearby tokens."""
        normal = np.random.default_rng(seed).normal
        width = config.width
        arrays = (
            normal(0.5, 1, (vocab_size, width)),
            normal(0, 0.1 / width, (width, width)),
            -0.2 * np.arange(config.window),
            normal(0, width**-0.5, (width, width)),
            normal(0, 1 / width, (config.classes, width)),
            np.log(class_priors),
        )
        return cls(*(array.astype(np.float32) for array in arrays))

    def flat(self) -> np.ndarray:
        return np.concatenate([array.ravel() for array in self])

    def viewing(self, flat_params: np.ndarray) -> "Weights":
        """Return weights with the same shapes as zero-copy views of `flat_params`."""
        parts = np.split(flat_params, np.cumsum([array.size for array in self])[:-1])
        return Weights(*(part.reshape(array.shape) for part, array in zip(parts, self)))


def _fast_exp(scaled_logits: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Compute `exp(logits + bias)` from logits premultiplied by `_EXPONENT_SCALE`, overwriting `scaled_logits`.

    A float32's bit pattern, read as an integer, is nearly linear in its logarithm, so a cast approximates the
    exponential within 6% at a fifth of the cost (Schraudolph, 1999). Both softmaxes are normalised by these same
    approximations, so their outputs still sum to 1. Float64 inputs use the exact exponential.
    """
    scaled_logits += (bias * _EXPONENT_SCALE + _FLOAT32_ONE_BITS).astype(
        scaled_logits.dtype
    )
    limit = _LOGIT_LIMIT * _EXPONENT_SCALE
    bits = np.clip(
        scaled_logits,
        _FLOAT32_ONE_BITS - limit,
        _FLOAT32_ONE_BITS + limit,
        out=scaled_logits,
    )
    if bits.dtype == np.float32:
        np.copyto(bits.ravel().view(np.int32), bits.ravel(), casting="unsafe")
        return bits
    return np.exp((bits - _FLOAT32_ONE_BITS) / _EXPONENT_SCALE)


def _sum_last_axis(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis using a matrix product, which is several times faster than `sum`."""
    length = values.shape[-1]
    return (values.reshape(-1, length) @ np.ones(length, values.dtype)).reshape(
        *values.shape[:-1], 1
    )


class Forward:
    """Forward pass over `inputs` (batch, window). `targets` holds the next-token classes of the trailing positions."""

    def __init__(self, weights: Weights, inputs: np.ndarray, targets: np.ndarray):
        (batch_size, window), stride, width = (
            inputs.shape,
            targets.shape[1],
            weights.embedding.shape[1],
        )
        self._weights = weights
        self._inputs = inputs
        self._by_window = (batch_size, stride, width)
        self._distances = np.arange(window - stride, window)[:, None] - np.arange(
            window
        )
        self._hits = targets.ravel() * targets.size + np.arange(targets.size)

        self._keys = weights.embedding.take(inputs, axis=0)
        self._own = self._keys[:, window - stride :].reshape(-1, width)
        self._scaled_queries = (
            self._own @ (weights.query_key * _EXPONENT_SCALE / width)
        ).reshape(self._by_window)
        scores = self._scaled_queries @ self._keys.transpose(0, 2, 1)
        self._attention = _fast_exp(scores, weights.distance_bias[self._distances])
        self._attention *= (self._distances >= 0).astype(scores.dtype)
        self._attention *= 1 / _sum_last_axis(self._attention)
        self._context = (self._attention @ self._keys).reshape(-1, width)

        self._hidden = self._context @ weights.value
        self._hidden += self._own
        np.maximum(self._hidden, 0, out=self._hidden)
        self._odds = _fast_exp(
            weights.output * _EXPONENT_SCALE @ self._hidden.T,
            weights.class_bias[:, None],
        )
        self._total_odds = _sum_last_axis(self._odds.T).ravel()

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each target."""
        return np.log(self._odds.take(self._hits) / self._total_odds).reshape(
            self._by_window[:2]
        )

    def gradient(self, loss_mask: np.ndarray) -> Weights:
        """Compute the gradient of the mean negative log-likelihood over the targets selected by `loss_mask`.

        This overwrites the forward activations to stay within the CPU cache, so the instance cannot be reused.
        """
        weights, (batch_size, stride, width) = self._weights, self._by_window
        scale = loss_mask.ravel().astype(self._odds.dtype) / int(
            np.count_nonzero(loss_mask)
        )
        d_logits = np.multiply(self._odds, scale / self._total_odds, out=self._odds)
        d_logits.ravel()[self._hits] -= scale
        d_hidden = d_logits.T @ weights.output
        d_hidden *= self._hidden > 0

        d_context = (d_hidden @ weights.value.T).reshape(self._by_window)
        d_scores = d_context @ self._keys.transpose(0, 2, 1)
        d_scores -= _sum_last_axis(d_context * self._context.reshape(self._by_window))
        d_scores *= self._attention
        d_queries = (d_scores @ self._keys).reshape(-1, width)
        d_keys = self._attention.transpose(0, 2, 1) @ d_context
        d_keys += d_scores.transpose(0, 2, 1) @ (
            self._scaled_queries * (1 / _EXPONENT_SCALE)
        )
        d_query_inputs = d_queries @ (weights.query_key.T / width) + d_hidden
        d_keys.reshape(batch_size, -1)[:, -stride * width :] += d_query_inputs.reshape(
            batch_size, -1
        )

        # View the gradients as complex numbers to scatter-add two columns at a time.
        d_embedding = np.zeros_like(weights.embedding)
        complex_dtype = np.result_type(d_keys.dtype, np.complex64)
        for totals, updates in zip(
            d_embedding.view(complex_dtype).T,
            d_keys.reshape(-1, width).view(complex_dtype).T,
        ):
            np.add.at(totals, self._inputs.ravel(), updates)
        causal_mask = self._distances >= 0
        return Weights(
            embedding=d_embedding,
            query_key=self._own.T @ d_queries / width,
            distance_bias=np.bincount(
                self._distances[causal_mask], d_scores.sum(axis=0)[causal_mask]
            ).astype(scale.dtype),
            value=self._context.T @ d_hidden,
            output=d_logits @ self._hidden,
            class_bias=_sum_last_axis(d_logits).ravel(),
        )


class Adam:
    """Adam optimiser that updates a flat parameter array in place."""

    _MEAN_DECAY, _SQUARE_DECAY, _FLOOR = 0.9, 0.99, 1e-5

    def __init__(self, params: np.ndarray, rate: float):
        self._values = params
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += (1 - self._MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - self._SQUARE_DECAY) * (gradient * gradient - self._square)
        bias_correction = (1 - self._SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - self._MEAN_DECAY**self._steps
        )
        self._values -= (
            self._rate
            * bias_correction
            * self._mean
            / (np.sqrt(self._square) + self._FLOOR)
        )
