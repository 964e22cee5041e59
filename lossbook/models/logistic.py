"""Logistic regression of default, solved to the exact optimum with Newton's method.

Each iteration is one Spark pass over the risk profiles, in which tasks aggregate the log loss, gradient and
Hessian. Any number of regressions can share a pass, so a full cross-validation needs about as many passes as
a single fit: a handful, compared with dozens per model for a quasi-Newton solver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.scoring import log_odds_to_probability
from lossbook.models.profiles import SingleClassError

MAX_ITERATIONS = 1000

# Newton's method converges quadratically, so after a step this small the coefficients are accurate to about 1e-10.
_STEP_TOLERANCE = 1e-5

# Limits the number of partial sums collected to the driver per pass.
_MAX_TASKS = 2000


@dataclass(frozen=True)
class LogisticModel:
    """Log odds of default as a linear function of columns. ``cost`` is the objective value at convergence."""

    intercept: float
    coefficients: Mapping[str, float]
    cost: float = math.nan

    def log_odds_sql(self) -> str:
        terms = "".join(
            f" + {weight!r}D * `{column}`"
            for column, weight in self.coefficients.items()
        )
        return f"{self.intercept!r}D{terms}"

    def score(self, df: DataFrame, output_col: str = "pd_12m") -> DataFrame:
        """Add a column with each row's probability of default."""
        return df.withColumn(
            output_col, log_odds_to_probability(F.expr(self.log_odds_sql()))
        )


@dataclass(frozen=True)
class RegressionSpec:
    """Settings for one regression. The objective is the total log loss plus ``sum(coefficient ** 2) / (2 * c)``.

    The intercept is not penalised, and an infinite ``c`` disables the L2 penalty. Profiles whose ``fold`` equals
    ``held_out`` are excluded from training. ``start`` is a similar model used to warm-start the solver.
    """

    columns: Sequence[str]
    c: float = 1.0
    held_out: int | None = None
    start: LogisticModel = LogisticModel(0.0, {})


def fit_logistic(
    profiles: DataFrame, columns: Sequence[str], c: float = 1.0
) -> LogisticModel:
    """Fit one regression of default on unscaled columns, weighted by ``good_count`` and ``bad_count``."""
    return fit_logistic_models(profiles, [RegressionSpec(columns, c)])[0]


def fit_logistic_models(
    profiles: DataFrame,
    specs: Sequence[RegressionSpec],
    max_iterations: int = MAX_ITERATIONS,
) -> list[LogisticModel]:
    """Fit multiple regressions, sharing each pass over the data."""
    columns = sorted({column for spec in specs for column in spec.columns})
    fold_expr = (
        "fold" if any(spec.held_out is not None for spec in specs) else "0 AS fold"
    )
    feature_exprs = (f"double(`{column}`) AS `{column}`" for column in columns)
    training_data = (
        profiles.selectExpr("good_count", "bad_count", fold_expr, *feature_exprs)
        .coalesce(_MAX_TASKS)
        .persist()
    )
    try:
        return _minimise(
            training_data, [_SolverState(spec) for spec in specs], max_iterations
        )
    finally:
        training_data.unpersist()


def _minimise(
    training_data: DataFrame, states: Sequence[_SolverState], max_iterations: int
) -> list[LogisticModel]:
    for _ in range(max_iterations):
        active_states = [state for state in states if state.model is None]
        if not active_states:
            return [state.model for state in states]
        trials = [
            (list(state.regression.columns), state.regression.held_out, state.weights)
            for state in active_states
        ]
        partial_sums = training_data.mapInArrow(
            _make_aggregation_task(trials), "trial int, sums array<double>"
        ).collect()
        for trial_index, state in enumerate(active_states):
            state.advance(
                [row.sums for row in partial_sums if row.trial == trial_index]
            )
    raise ArithmeticError(
        f"Logistic regression did not converge in {max_iterations} iterations"
    )


class _SolverState:
    """Newton solver state for one regression. ``weights`` (intercept first) is the next point to evaluate."""

    def __init__(self, spec: RegressionSpec) -> None:
        initial_model = spec.start
        self.regression = spec
        self.weights = np.array(
            [
                initial_model.intercept,
                *(initial_model.coefficients.get(c, 0.0) for c in spec.columns),
            ]
        )
        self.model: LogisticModel | None = None
        self._penalty = np.array([0.0] + [1 / spec.c] * len(spec.columns))
        self._accepted = self.weights
        self._accepted_cost = math.inf

    def advance(self, partial_sums: Sequence[Sequence[float]]) -> None:
        """Take a Newton step from the evaluated point, or halve the previous step if it increased the cost."""
        num_weights = len(self.weights)
        sums = (
            np.array(partial_sums)
            .reshape(-1, 3 + num_weights + num_weights**2)
            .sum(axis=0)
        )
        (goods, bads, loss), gradient, hessian = np.split(sums, [3, 3 + num_weights])
        if not (goods and bads):
            raise SingleClassError
        if not np.isfinite(sums).all():
            raise ValueError("Model inputs must be finite and not null")
        if not self.weights.any():
            # Derive the sums for the best intercept-only model from those at zero weights, saving about two passes.
            bad_rate = bads / (goods + bads)
            gradient = gradient + (4 * bad_rate - 2) * hessian[:num_weights]
            hessian = 4 * bad_rate * (1 - bad_rate) * hessian
            loss = -bads * math.log(bad_rate) - goods * math.log1p(-bad_rate)
            self.weights = np.array([math.log(bads / goods), *self.weights[1:]])

        cost = loss + self._penalty @ self.weights**2 / 2
        if cost > self._accepted_cost * (1 + 1e-12):
            self.weights = (self._accepted + self.weights) / 2
            return
        gradient += self._penalty * self.weights
        step = np.linalg.solve(
            hessian.reshape(num_weights, num_weights) + np.diag(self._penalty), gradient
        )
        self._accepted, self._accepted_cost = self.weights, cost
        self.weights = self.weights - step
        if np.abs(step).max() < _STEP_TOLERANCE:
            intercept, *slopes = self.weights.tolist()
            coefficients = dict(zip(self.regression.columns, slopes, strict=True))
            self.model = LogisticModel(
                intercept, coefficients, float(cost - gradient @ step / 2)
            )


def _make_aggregation_task(
    trials: Sequence[tuple[list[str], int | None, np.ndarray]],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a task that sums goods, bads, loss, gradient and Hessian for each (columns, held-out fold, weights)."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = [
            np.zeros(3 + len(weights) + len(weights) ** 2) for _, _, weights in trials
        ]
        for batch in batches:
            arrays = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in batch.schema.names
            }
            for trial_sums, (columns, held_out, weights) in zip(
                sums, trials, strict=True
            ):
                train_mask = True if held_out is None else arrays["fold"] != held_out
                goods = arrays["good_count"] * train_mask
                bads = arrays["bad_count"] * train_mask
                inputs = np.vstack(
                    [np.ones(batch.num_rows), *(arrays[column] for column in columns)]
                )
                loan_counts = goods + bads
                log_odds = weights @ inputs
                neg_log_prob_good = np.logaddexp(0, log_odds)
                pd = np.exp(log_odds - neg_log_prob_good)
                loss = loan_counts @ neg_log_prob_good - bads @ log_odds
                gradient = inputs @ (loan_counts * pd - bads)
                hessian = (inputs * (loan_counts * pd * (1 - pd))) @ inputs.T
                trial_sums += np.concatenate(
                    [[goods.sum(), bads.sum(), loss], gradient, hessian.ravel()]
                )
        yield pa.record_batch(
            {"trial": pa.array(range(len(sums)), pa.int32()), "sums": sums}
        )

    return aggregate_partition
