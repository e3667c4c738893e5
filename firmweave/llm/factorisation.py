"""A second-order factorisation machine (Rendle 2010) for binary labels, trained across executors.

Each feature has a weight and a latent vector, and the interaction of two features is the dot
product of their vectors. The sum over all pairs equals half of (the squared sum minus the sum of
squares), so scoring a row is linear in its number of features.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.llm import arrays

_INIT_SCALE = 0.01
_ADAM_BETAS = (0.9, 0.99)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for iterative parameter mixing.

    In each round, every shard trains from the same parameters and the results are averaged.

    Attributes:
        rank: Dimension of each feature's latent vector.
        rounds: Number of training and averaging rounds.
        steps, step_rows, learning_rate: Adam steps per shard and round, mini-batch size and
            learning rate.
        penalty: L2 penalty on all parameters.
        shard_rows: Target number of examples per shard.
    """

    rank: int = 4
    rounds: int = 2
    steps: int = 200
    step_rows: int = 64
    learning_rate: float = 0.02
    penalty: float = 1e-3
    shard_rows: int = 4_000
    seed: int = 42


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows in CSR layout: distinct feature indices (``slots``) and their ``values``."""

    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = arrays.concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.slots[entry_indices],
            self.values[entry_indices],
            arrays.lengths_to_offsets(lengths),
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with one ``parameters`` column per feature: its weight, then its latent vector."""

    parameters: np.ndarray

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Return the sum of each row's linear terms and pairwise feature interactions."""
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss."""
        log_odds, factor_terms, factor_sums = self._forward(rows)
        row_indices = arrays.parent_indices(rows.offsets)
        linear_grad = ((arrays.logistic(log_odds) - labels) / len(labels))[
            row_indices
        ] * rows.values
        grads = [
            linear_grad,
            *(
                linear_grad * (total[row_indices] - term)
                for term, total in zip(factor_terms, factor_sums)
            ),
        ]
        return np.array(
            [np.bincount(rows.slots, grad, self.parameters.shape[1]) for grad in grads]
        )

    def _forward(
        self, rows: SparseRows
    ) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        linear, *factor_terms = (
            parameter[rows.slots] * rows.values for parameter in self.parameters
        )
        factor_sums = [arrays.row_sums(term, rows.offsets) for term in factor_terms]
        unary_sums = arrays.row_sums(
            linear - sum(term**2 for term in factor_terms) / 2, rows.offsets
        )
        return (
            unary_sums + sum(total**2 for total in factor_sums) / 2,
            factor_terms,
            factor_sums,
        )


def train(
    examples_df: DataFrame, num_features: int, config: TrainingConfig = TrainingConfig()
) -> FactorisationMachine:
    """Fit a model to materialized rows of (``id``, ``label``, ``slots``, ``values``).

    The result is independent of partitioning and row order. The driver collects one model per
    shard, so the caller must limit the number of examples.
    """
    num_examples = examples_df.count()
    num_shards = max(math.ceil(num_examples / config.shard_rows), 1)
    by_shard = examples_df.withColumn(
        "shard", F.pmod(F.hash("id"), F.lit(num_shards))
    ).groupBy("shard")
    parameters = np.random.default_rng(config.seed).normal(
        0, _INIT_SCALE, (1 + config.rank, num_features)
    )
    if not num_examples:
        return FactorisationMachine(np.zeros_like(parameters))

    for round_number in range(config.rounds):

        def fit_shard(shard: pa.Table) -> pa.Table:
            shard_parameters = _train_shard(
                parameters, shard.sort_by("id"), config, round_number
            )
            return pa.table(
                {
                    "part": [
                        (shard_parameters * shard.num_rows / num_examples)
                        .astype("<f4")
                        .tobytes()
                    ]
                }
            )

        weighted_models = sorted(
            row.part
            for row in by_shard.applyInArrow(fit_shard, "part binary").collect()
        )
        weighted_mean = sum(
            np.frombuffer(model_bytes, "<f4").astype(float)
            for model_bytes in weighted_models
        )
        parameters = weighted_mean.reshape(parameters.shape)
    return FactorisationMachine(parameters)


def _train_shard(
    initial_parameters: np.ndarray,
    shard: pa.Table,
    config: TrainingConfig,
    round_number: int,
) -> np.ndarray:
    slots, offsets = arrays.to_ragged(shard["slots"].combine_chunks())
    rows = SparseRows(
        slots, arrays.to_ragged(shard["values"].combine_chunks())[0], offsets
    )
    labels = shard["label"].to_numpy()
    rng = np.random.default_rng([config.seed, round_number])
    parameters = initial_parameters.copy()
    first_moment = np.zeros_like(initial_parameters)
    second_moment = np.zeros_like(initial_parameters)
    model, (beta1, beta2) = FactorisationMachine(parameters), _ADAM_BETAS
    for step in range(1, config.steps + 1):
        batch_indices = rng.integers(len(labels), size=config.step_rows)
        grad = (
            model.gradient(rows.take(batch_indices), labels[batch_indices])
            + config.penalty * parameters
        )
        first_moment += (1 - beta1) * (grad - first_moment)
        second_moment += (1 - beta2) * (grad**2 - second_moment)
        step_size = (
            config.learning_rate * (1 - (step - 1) / config.steps) / (1 - beta1**step)
        )
        # A large epsilon keeps a word seen once from being updated as much as a feature in every row.
        parameters -= (
            step_size
            * first_moment
            / (np.sqrt(second_moment / (1 - beta2**step)) + 1e-3)
        )
    return parameters
