"""Online logistic regression on binary features using FTRL-Proximal (McMahan et al., 2013)."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Ftrl(NamedTuple):
    """FTRL optimizer with the per-coordinate learning rate ``alpha / (beta + sqrt(sum of squared gradients))``.

    A weight stays exactly zero until its accumulated gradient exceeds ``l1``, which keeps the model sparse.
    Each step drops a ``dropout`` fraction of an example's features, and the weights are not rescaled afterwards,
    so a short example can be classified from its few informative features. Only the bias can be negative, so
    adding benign text cannot lower an example's score.
    """

    alpha: float = 10.0
    beta: float = 1.0
    l1: float = 20.0
    l2: float = 0.0
    epochs: int = 20
    dropout: float = 0.3

    def fit(
        self,
        examples: Sequence[np.ndarray],
        labels: Sequence[int],
        num_features: int,
        logits: np.ndarray | None = None,
    ) -> np.ndarray:
        """Fit and return the model weights.

        Each example lists its distinct feature indices, all below ``num_features``, starting with the bias (index 0).
        If a base model's ``logits`` are given, the weights are additive corrections that leave its bias unchanged.
        """
        z = np.zeros(num_features)
        grad_sq_sum = np.zeros(num_features)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                keep_mask = rng.random(len(examples[i])) >= self.dropout
                keep_mask[0] = True
                features = examples[i][keep_mask]
                active_z = z[features]
                active_grad_sq_sum = grad_sq_sum[features]
                grad_norm = np.sqrt(active_grad_sq_sum)
                weights = self._weights(active_z, grad_norm)
                logit = weights.sum() if logits is None else weights.sum() + logits[i]
                gradient = (1 + math.tanh(logit / 2)) / 2 - labels[i]
                active_grad_sq_sum += gradient**2
                z[features] = (
                    active_z
                    + gradient
                    - (np.sqrt(active_grad_sq_sum) - grad_norm) / self.alpha * weights
                )
                grad_sq_sum[features] = active_grad_sq_sum
                if logits is not None:
                    z[0] = 0
        return self._weights(z, np.sqrt(grad_sq_sum))

    def _weights(self, z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        thresholded = np.maximum(-z - self.l1, 0)
        thresholded[0] = -z[0]
        return thresholded / ((self.beta + grad_norm) / self.alpha + self.l2)
