"""A class-factored log-bilinear model of symbol sequences, trained with noise-contrastive estimation (NCE).

The context symbols' embeddings are multiplied by position-specific matrices and summed into a predicted
vector. The score of a symbol or class is the dot product of its output vector with that prediction, plus a
bias (Mnih and Teh, 2012). Training only discriminates true symbols from noise samples, so it never sums over
the vocabulary. Scoring normalizes exactly, over all classes and over the symbols in the target's class.
"""

from itertools import pairwise

import numpy as np

from shelfledger.llm.batches import lengths_to_bounds

ROWS_PER_MATMUL = 2048


class LogBilinearModel:
    """Log-bilinear model initialized to the unigram distribution of ``counts``.

    All learned parameters are stored in the flat ``state`` array.
    """

    def __init__(
        self,
        counts: np.ndarray,
        context_size: int,
        dimension: int,
        n_classes: int,
        seed: int,
    ):
        self.context_size = context_size
        self._dimension = dimension
        self._symbol_prior = counts / counts.sum()
        # Bin symbols into classes of equal total sqrt(frequency), so frequent symbols fall into small classes.
        frequency_order = np.argsort(-counts, kind="stable")
        sqrt_counts = np.sqrt(counts[frequency_order])
        classes = np.unique(
            (np.cumsum(sqrt_counts) - sqrt_counts) * n_classes // sqrt_counts.sum(),
            return_inverse=True,
        )[1]
        self._class_of = classes[np.argsort(frequency_order)].astype(np.int16)
        self._members = np.split(frequency_order, np.flatnonzero(np.diff(classes)) + 1)
        self._class_prior = np.bincount(self._class_of, self._symbol_prior)

        # Context embeddings, position matrices, and the symbol and class output vectors with their biases.
        self._shapes = [
            (len(counts), dimension),
            (context_size * dimension, dimension),
            (len(counts), dimension + 1),
            (len(self._members), dimension + 1),
        ]
        # Row 0 holds the weights; row 1 holds the accumulated squared gradients for AdaGrad.
        self.state = np.zeros(
            (2, sum(rows * columns for rows, columns in self._shapes)), np.float32
        )
        self.state[1] = 0.1
        embeddings, positions, symbols, classes = self._tables(self.state[0])
        embeddings[:] = np.random.default_rng(seed).normal(
            scale=0.05, size=embeddings.shape
        )
        positions[:] = np.tile(np.eye(dimension), (context_size, 1))
        symbols[:, -1], classes[:, -1] = np.log(self._symbol_prior), np.log(
            self._class_prior
        )

    def learn(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        n_noise: int,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Run one AdaGrad step on a batch. All rows share ``n_noise`` samples from the unigram distribution."""
        weights, squared_grad_sums = self.state
        gradient = np.zeros_like(weights)
        _, positions, symbols, classes = self._tables(weights)
        grad_embeddings, grad_positions, grad_symbols, grad_classes = self._tables(
            gradient
        )
        context_embeddings, predicted = self._predict(contexts)

        grad_predicted = np.zeros_like(predicted)
        for vectors, grad_vectors, prior, true_ids in (
            (symbols, grad_symbols, self._symbol_prior, targets),
            (classes, grad_classes, self._class_prior, self._class_of[targets]),
        ):
            noise_ids = rng.choice(len(prior), n_noise, p=prior)
            log_expected_counts = np.log(n_noise * prior, dtype=np.float32)
            true_vectors = vectors.take(true_ids, axis=0)
            true_error = _sigmoid(
                log_expected_counts[true_ids]
                - np.einsum("ij,ij->i", predicted, true_vectors)
            )[:, None]
            noise_error = _sigmoid(
                predicted @ vectors[noise_ids].T - log_expected_counts[noise_ids]
            )
            _scatter_add_rows(grad_vectors, true_ids, true_error * predicted)
            _scatter_add_rows(grad_vectors, noise_ids, -(noise_error.T @ predicted))
            grad_predicted += (
                true_error * true_vectors - noise_error @ vectors[noise_ids]
            )
        grad_positions += context_embeddings.T @ grad_predicted[:, :-1] / len(targets)
        _scatter_add_rows(
            grad_embeddings,
            contexts.ravel(),
            (grad_predicted[:, :-1] @ positions.T).reshape(-1, self._dimension),
        )

        squared_grad_sums += gradient * gradient
        weights += np.float32(learning_rate) * gradient / np.sqrt(squared_grad_sums)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its row of ``contexts``."""
        _, _, symbols, classes = self._tables(self.state[0])
        target_classes = self._class_of[targets]
        class_order = np.argsort(target_classes, kind="stable")
        log_probs = np.empty(len(targets))
        class_bounds = lengths_to_bounds(
            np.bincount(target_classes, minlength=len(classes))
        )
        for class_id, (class_start, class_end) in enumerate(pairwise(class_bounds)):
            member_vectors = symbols[self._members[class_id]]
            for start in range(class_start, class_end, ROWS_PER_MATMUL):
                rows = class_order[start : min(start + ROWS_PER_MATMUL, class_end)]
                _, predicted = self._predict(contexts.take(rows, axis=0))
                class_scores = classes @ predicted.T
                score = class_scores[class_id] + np.einsum(
                    "ij,ij->i", predicted, symbols.take(targets[rows], axis=0)
                )
                log_probs[rows] = (
                    score
                    - _log_sum_exp(class_scores)
                    - _log_sum_exp(member_vectors @ predicted.T)
                )
        return log_probs

    def _tables(self, flat_array: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum([rows * columns for rows, columns in self._shapes])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(flat_array, ends[:-1]), self._shapes)
        ]

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings and the predicted vectors, with a trailing 1 for the bias."""
        embeddings, positions, _, _ = self._tables(self.state[0])
        context_embeddings = embeddings.take(contexts, axis=0).reshape(
            len(contexts), -1
        )
        predicted = np.ones((len(contexts), self._dimension + 1), np.float32)
        np.matmul(context_embeddings, positions, out=predicted[:, :-1])
        return context_embeddings, predicted


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-values, 30)))


def _log_sum_exp(scores: np.ndarray) -> np.ndarray:
    """Compute the log-sum-exp of each column. Overwrites ``scores``."""
    max_scores = scores.max(axis=0)
    scores -= max_scores
    return max_scores + np.log(np.exp(scores, out=scores).sum(axis=0))


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    width = table.shape[1]
    flat_indices = (
        row_indices.astype(np.intp)[:, None] * width + np.arange(width)
    ).ravel()
    # An unpickled array has its own dtype instance, which sends NumPy down a much slower path; the views avoid this.
    np.add.at(
        table.reshape(-1).view(np.float32),
        flat_indices,
        values.ravel().view(np.float32),
    )
