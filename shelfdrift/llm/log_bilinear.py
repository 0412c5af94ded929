"""A log-bilinear language model over integer symbols, trained by noise-contrastive estimation (NCE).

The embeddings of the context symbols are multiplied by position-specific matrices and summed into a
predicted vector. A symbol's score is the dot product of that vector with its output embedding, plus
a bias (Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language
models", 2012).
"""

import numpy as np

BATCH_SIZE = 2048
NOISE_SAMPLES = 16
TOKENS_PER_NOISE_DRAW = 16
_CONTEXT_BATCH_SIZE = 256


class LogBilinear:
    """Log-bilinear model. All weights are views of the flat ``parameters`` vector for easy averaging."""

    def __init__(
        self, parameters: np.ndarray, vocab_size: int, context: int, width: int
    ) -> None:
        # An unpickled array has its own copy of the dtype, which makes ``np.add.at`` much slower.
        self.parameters = parameters = parameters.view(parameters.dtype.type)
        self.shape = vocab_size, context, width
        inputs, outputs, self.bias, mixing = np.split(
            parameters, np.cumsum([vocab_size * width, vocab_size * width, vocab_size])
        )
        self.inputs = inputs.reshape(-1, width)
        self.outputs = outputs.reshape(-1, width)
        self.mixing = mixing.reshape(context * width, width)

    @classmethod
    def initial(
        cls, unigram: np.ndarray, context: int, width: int, seed: int
    ) -> "LogBilinear":
        """Create a model that predicts the given unigram probabilities in every context."""
        n_params = len(unigram) * (2 * width + 1) + context * width**2
        model = cls(np.zeros(n_params, np.float32), len(unigram), context, width)
        rng = np.random.default_rng(seed)
        model.inputs[:] = rng.normal(0, 0.3, model.inputs.shape)
        model.mixing[:] = rng.normal(0, (context * width) ** -0.5, model.mixing.shape)
        model.bias[:] = np.log(unigram)
        return model

    def log_probabilities(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        normalisers: "Normalisers | None" = None,
    ) -> np.ndarray:
        """Return the natural log-probability of each target, normalised over all symbols.

        The ``normalisers`` cache can be reused across calls as long as the weights do not change.
        """
        predicted = self._features(contexts) @ self.mixing
        scores = np.einsum("ij,ij->i", predicted, self.outputs.take(targets, 0))
        return (
            scores
            + self.bias[targets]
            - (normalisers or Normalisers(self)).of(contexts)
        )

    def log_totals(self, contexts: np.ndarray) -> np.ndarray:
        """Return the log-sum-exp of all symbol scores for each context."""
        predicted = self._features(contexts) @ self.mixing
        log_norms = np.zeros(len(contexts))
        for start in range(0, len(contexts), _CONTEXT_BATCH_SIZE):
            batch = slice(start, start + _CONTEXT_BATCH_SIZE)
            scores = self.outputs @ predicted[batch].T
            scores += self.bias[:, None]
            scores -= (max_scores := scores.max(axis=0))
            log_norms[batch] = max_scores + np.log(
                np.exp(scores, out=scores).sum(axis=0)
            )
        return log_norms

    def gradient(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise: np.ndarray,
        log_expected: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the NCE loss for classifying targets against noise samples.

        Each row of ``noise`` is shared by ``TOKENS_PER_NOISE_DRAW`` consecutive tokens.
        ``log_expected`` is the log of each symbol's expected count in one row.
        """
        batch_size, width = len(targets), self.shape[2]
        features = self._features(contexts)
        padded = np.zeros(
            (len(noise) * TOKENS_PER_NOISE_DRAW, width), self.parameters.dtype
        )
        predicted = np.matmul(features, self.mixing, out=padded[:batch_size])
        grouped = padded.reshape(len(noise), -1, width)
        logit_offsets = self.bias - log_expected

        target_vectors = self.outputs.take(targets, 0)
        noise_vectors = self.outputs.take(noise, 0)
        target_error = (
            _sigmoid(
                np.einsum("ij,ij->i", predicted, target_vectors)
                + logit_offsets[targets]
            )
            - 1
        )
        noise_error = _sigmoid(
            grouped @ noise_vectors.mT + logit_offsets[noise][:, None]
        )
        noise_error.reshape(len(padded), -1)[batch_size:] = 0
        grad_predicted = (
            target_error[:, None] * target_vectors
            + (noise_error @ noise_vectors).reshape(-1, width)[:batch_size]
        )

        grad = LogBilinear(np.zeros_like(self.parameters), *self.shape)
        _scatter_add_rows(grad.outputs, targets, target_error[:, None] * predicted)
        _scatter_add_rows(grad.outputs, noise, noise_error.mT @ grouped)
        _scatter_add_rows(grad.inputs, contexts, grad_predicted @ self.mixing.T)
        np.add.at(grad.bias, targets, target_error)
        np.add.at(grad.bias, noise.ravel(), np.einsum("ijk->ik", noise_error).ravel())
        grad.mixing[:] = features.T @ grad_predicted
        return grad.parameters

    def _features(self, contexts: np.ndarray) -> np.ndarray:
        return self.inputs.take(contexts, 0).reshape(len(contexts), len(self.mixing))


class Normalisers:
    """Fixed-size, direct-mapped cache of a model's log normalisers, keyed by context."""

    def __init__(self, model: LogBilinear, slots: int = 1 << 18) -> None:
        self.model = model
        self.codes = np.full(slots, -1)
        self.totals = np.zeros(slots)

    def of(self, contexts: np.ndarray) -> np.ndarray:
        """Return each context's log normaliser, computing it only for distinct cache misses."""
        vocab_size, context, _ = self.model.shape
        keys = np.ravel_multi_index(contexts.T, (vocab_size,) * context)
        slots = keys % len(self.codes)
        log_norms = self.totals[slots]
        misses = np.flatnonzero(self.codes[slots] != keys)
        _, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        log_norms[misses] = self.model.log_totals(contexts[unique_misses])[inverse]
        self.codes[slots[unique_misses]] = keys[unique_misses]
        inserted = unique_misses[
            self.codes[slots[unique_misses]] == keys[unique_misses]
        ]
        self.totals[slots[inserted]] = log_norms[inserted]
        return log_norms


class Trainer:
    """Trains a model in place with Adagrad, sampling noise from the unigram distribution."""

    def __init__(
        self, model: LogBilinear, unigram: np.ndarray, learning_rate: float, seed: int
    ) -> None:
        self.model = model
        self.unigram = unigram
        self.rate = np.float32(learning_rate)
        self.log_expected = np.log(NOISE_SAMPLES * unigram).astype(np.float32)
        # A positive initial accumulator keeps a symbol's first few updates from taking a full step.
        self.squares = np.full_like(model.parameters, 10)
        self.random = np.random.default_rng(seed)

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Train for one pass over the examples in random order."""
        order = self.random.permutation(len(targets))
        n_draws = -(-len(targets) // TOKENS_PER_NOISE_DRAW)
        noise_counts = self.random.multinomial(n_draws * NOISE_SAMPLES, self.unigram)
        noise = self.random.permutation(
            np.repeat(np.arange(len(noise_counts)), noise_counts)
        ).reshape(n_draws, -1)
        for start in range(0, len(targets), BATCH_SIZE):
            batch = order[start : start + BATCH_SIZE]
            batch_noise = noise[start // TOKENS_PER_NOISE_DRAW :][
                : BATCH_SIZE // TOKENS_PER_NOISE_DRAW
            ]
            batch_contexts = contexts.take(batch, 0)
            grad = self.model.gradient(
                batch_contexts, targets[batch], batch_noise, self.log_expected
            )
            self.squares += grad * grad
            self.model.parameters -= self.rate * grad / np.sqrt(self.squares)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add_rows(
    matrix: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    flat_indices = np.arange(matrix.size).reshape(matrix.shape).take(row_indices, 0)
    np.add.at(matrix.reshape(-1), flat_indices.ravel(), values.ravel())
