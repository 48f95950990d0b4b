"""A small character-level CNN that classifies a value from its text and surrounding context.

Characters are embedded and convolved. Activations are pooled separately over the left context, the
value and the right context, and a linear layer outputs the logit. A long value is not truncated:
it is split into windows that share the same context, and their logits are averaged.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from coursewatch.llm.text import lengths_to_offsets, offsets_to_segment_ids

BEFORE, VALUE, AFTER = 24, 48, 12

_KERNEL, _EMBEDDING, _FILTERS = 5, 12, 32
# Code 0 is padding, and all non-ASCII characters map to the last code.
_VOCAB_SIZE = 128
_INPUT_WIDTH = BEFORE + VALUE + AFTER
_SEGMENT_SLICES = (
    slice(0, BEFORE),
    slice(BEFORE, BEFORE + VALUE),
    slice(BEFORE + VALUE, _INPUT_WIDTH),
)
_SCORING_BATCH_SIZE = 512

# (left context, value, right context)
Excerpt = tuple[str, str, str]


def encode(excerpts: Sequence[Excerpt]) -> tuple[np.ndarray, np.ndarray]:
    """Encode excerpts as windows of character codes, and return each window's excerpt index."""
    windows, window_counts = [], []
    for before, value, after in excerpts:
        left, right = before[-BEFORE:].rjust(BEFORE, "\0"), after[:AFTER].ljust(
            AFTER, "\0"
        )
        last_start = max(len(value) - VALUE, 0)
        starts = [*range(0, last_start, VALUE), last_start]
        windows += [
            left + value[i : i + VALUE].ljust(VALUE, "\0") + right for i in starts
        ]
        window_counts.append(len(starts))
    code_points = np.frombuffer("".join(windows).encode("utf-32-le"), np.uint32)
    codes = np.minimum(code_points, _VOCAB_SIZE - 1).astype(np.uint8)
    return codes.reshape(-1, _INPUT_WIDTH), offsets_to_segment_ids(
        lengths_to_offsets(window_counts)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class CharCnn:
    """A character-level CNN with its weights keyed by parameter name."""

    weights: dict[str, np.ndarray]

    @classmethod
    def initial(cls, rng: np.random.Generator) -> "CharCnn":
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return scale * rng.standard_normal(shape, np.float32)

        return cls(
            {
                "embedding": sample_normal(0.3, _VOCAB_SIZE, _EMBEDDING),
                "filters": sample_normal(0.15, _KERNEL * _EMBEDDING, _FILTERS),
                "filter_bias": sample_normal(0, _FILTERS),
                "output": sample_normal(0.05, (len(_SEGMENT_SLICES) + 1) * _FILTERS),
                "output_bias": sample_normal(0, 1),
            }
        )

    @classmethod
    def train(
        cls, excerpts: Sequence[Excerpt], labels: np.ndarray, steps: int, seed: int
    ) -> "CharCnn":
        """Minimise logistic loss with Adam, using random mini-batches and learning rate decay."""
        rng = np.random.default_rng(seed)
        model = cls.initial(rng)
        codes, excerpt_ids = encode(excerpts)
        offsets = excerpt_ids.searchsorted(np.arange(len(excerpts) + 1))
        first_moments, second_moments = (
            dict.fromkeys(model.weights, 0.0) for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch = rng.integers(len(excerpts), size=48)
            windows = codes[rng.integers(offsets[batch], offsets[batch + 1])]
            lr = (
                0.02
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in model.gradients(windows, labels[batch]).items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
                model.weights[name] -= (
                    lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
                )
        return model

    def logits(self, excerpts: Sequence[Excerpt]) -> np.ndarray:
        codes, excerpt_ids = encode(excerpts)
        logits = np.zeros(len(codes))
        for start in range(0, len(codes), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            logits[batch] = self.forward(codes[batch])[0]
        return np.bincount(excerpt_ids, logits) / np.bincount(excerpt_ids)

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return per-window logits, followed by the intermediates needed for backpropagation."""
        weights = self.weights
        patches = (
            weights["embedding"]
            .take(_extract_conv_windows(codes), axis=0)
            .reshape(codes.size, -1)
        )
        activations = np.maximum(
            patches @ weights["filters"] + weights["filter_bias"], 0
        )
        activations = activations.reshape(len(codes), _INPUT_WIDTH, _FILTERS)
        max_pooled = [
            activations[:, segment].max(axis=1) for segment in _SEGMENT_SLICES
        ]
        mean_pooled = np.einsum(
            "np,npf->nf",
            _mean_pooling_weights(codes),
            activations[:, _SEGMENT_SLICES[1]],
        )
        pooled = np.hstack([*max_pooled, mean_pooled])
        return (
            pooled @ weights["output"] + weights["output_bias"],
            patches,
            activations,
            pooled,
        )

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean logistic loss with respect to each parameter."""
        logits, patches, activations, pooled = self.forward(codes)
        grad_logits = ((sigmoid(logits) - labels) / len(codes)).astype(logits.dtype)
        *grad_maxes, grad_mean = np.hsplit(
            np.outer(grad_logits, self.weights["output"]), len(_SEGMENT_SLICES) + 1
        )

        grad_activations = np.zeros_like(activations)
        for segment, grad_max in zip(_SEGMENT_SLICES, grad_maxes):
            max_indices = activations[:, segment].argmax(axis=1, keepdims=True)
            np.put_along_axis(
                grad_activations[:, segment], max_indices, grad_max[:, None], axis=1
            )
        grad_activations[:, _SEGMENT_SLICES[1]] += (
            _mean_pooling_weights(codes)[:, :, None] * grad_mean[:, None]
        )
        grad_conv = (grad_activations * (activations > 0)).reshape(-1, _FILTERS)

        grad_patches = (grad_conv @ self.weights["filters"].T).reshape(-1, _EMBEDDING)
        patch_codes = _extract_conv_windows(codes).ravel()
        return {
            "embedding": np.column_stack(
                [np.bincount(patch_codes, grad, _VOCAB_SIZE) for grad in grad_patches.T]
            ),
            "filters": patches.T @ grad_conv,
            "filter_bias": grad_conv.sum(axis=0),
            "output": pooled.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }


def _extract_conv_windows(codes: np.ndarray) -> np.ndarray:
    """Return the zero-padded, kernel-sized window of codes centred on each position."""
    padded = np.pad(codes.astype(np.intp), [(0, 0), (_KERNEL // 2, _KERNEL // 2)])
    return np.lib.stride_tricks.sliding_window_view(padded, _KERNEL, axis=1)


def _mean_pooling_weights(codes: np.ndarray) -> np.ndarray:
    """Return weights for mean pooling over the value's characters, excluding padding."""
    mask = (codes[:, _SEGMENT_SLICES[1]] > 0).astype(np.float32)
    return mask / np.maximum(mask.sum(axis=1, keepdims=True), 1)
