"""Non-negative logistic regression with a penalty on the logit differences of paired inputs."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starweave.llm.ragged import unpack_lists

MAX_SWEEPS = 300
TOLERANCE = 1e-3

# The bias is fitted with one pseudo-observation with this label, which keeps it finite.
PRIOR_RATE = 0.01


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Rows:
    """A row-weighted sparse matrix of 1 and -1, stored as row indices and signs per column."""

    columns: list[tuple[np.ndarray, np.ndarray]]
    counts: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, n_columns: int) -> "Rows":
        """Build from each row's ``count`` and column indices of 1 (``plus``) and -1 (``minus``)."""
        unpacked = [
            unpack_lists(table[name].combine_chunks()) for name in ("plus", "minus")
        ]
        columns = np.concatenate([values.to_numpy() for values, _ in unpacked])
        rows = np.concatenate(
            [np.repeat(np.arange(len(table)), sizes) for _, sizes in unpacked]
        )
        signs = np.repeat(np.int8([1, -1]), [len(values) for values, _ in unpacked])
        end_offsets = np.cumsum(np.bincount(columns, minlength=n_columns))
        by_column = np.split(np.argsort(columns, kind="stable"), end_offsets)[:-1]
        counts = table["count"].to_numpy().astype(float)
        return cls([(rows[indices], signs[indices]) for indices in by_column], counts)


def fit_weights(
    samples: Rows,
    labels: np.ndarray,
    pairs: Rows,
    l1: float,
    l2: float,
    pair_penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the bias and weights w >= 0 that minimise the penalised log loss over the samples.

    The penalty is
    ``l1 * sum(w) + l2 / 2 * sum(w^2) + pair_penalty / 2 * sum(count * (pair . w)^2)``,
    where a pair is the difference of two inputs that should have similar scores. Uses coordinate
    descent with Newton steps clipped to [-1, 1].
    """
    bias, weights = 0.0, np.zeros(len(samples.columns))
    linear_terms = np.zeros(len(labels))
    logit_diffs = np.zeros(len(pairs.counts))

    def compute_loss_derivatives(rows: np.ndarray | slice) -> tuple[float, float]:
        probs = sigmoid(bias + linear_terms[rows])
        counts = samples.counts[rows]
        return counts @ (probs - labels[rows]), counts @ (probs * (1 - probs))

    for _ in range(MAX_SWEEPS):
        (grad, hess), prior = compute_loss_derivatives(slice(None)), sigmoid(bias)
        step = _clip_step(-(grad + prior - PRIOR_RATE) / (hess + prior * (1 - prior)))
        bias, max_change = bias + step, abs(step)
        for column, ((rows, _), (pair_rows, signs)) in enumerate(
            zip(samples.columns, pairs.columns)
        ):
            grad, hess = compute_loss_derivatives(rows)
            if len(pair_rows):
                grad += (
                    pair_penalty
                    * pairs.counts[pair_rows]
                    @ (signs * logit_diffs[pair_rows])
                )
                hess += pair_penalty * pairs.counts[pair_rows].sum()
            weight = weights[column]
            if step := max(
                _clip_step(-(grad + l1 + l2 * weight) / (hess + l2 + 1e-9)), -weight
            ):
                weights[column] += step
                linear_terms[rows] += step
                logit_diffs[pair_rows] += signs * step
                max_change = max(max_change, abs(step))
        if max_change < TOLERANCE:
            break
    return float(bias), weights


def _clip_step(step: float) -> float:
    return max(min(step, 1.0), -1.0)
