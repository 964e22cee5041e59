"""Expected losses on a loan amortised in equal monthly instalments, discounted at the loan's rate.

The marginal PD, discount factor and balance are all geometric in the month index, and the loss is piecewise linear
in the balance, with breakpoints at the LGD cap and floor. The sum over months therefore has a closed form, and
its computational cost is independent of the loan term.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossbook.functions.numeric import clamp
from lossbook.policy import STANDARD_POLICY, ProvisionPolicy

# Finite substitute for log(0): exp() underflows to exactly 0, but multiplying it by 0 does not produce NaN.
_LOG_OF_ZERO = -1000.0


def monthly_log_survival(pd_12m: Column) -> Column:
    """Return the log of the monthly survival probability for a 12-month PD clamped to [0, 1]."""
    pd = clamp(pd_12m, 0, 1).cast("double")
    return F.when(pd < 1, F.log1p(-pd) / 12).otherwise(_LOG_OF_ZERO)


def monthly_log_discount(annual_rate: Column) -> Column:
    """Return the log of the monthly discount factor. Negative rates are treated as 0."""
    return -F.log1p(F.greatest(annual_rate.cast("double"), F.lit(0.0)) / 12)


@dataclass(frozen=True)
class Annuity:
    """An amortising ``balance`` with ``months`` instalments remaining and post-haircut collateral value ``cover``."""

    balance: Column
    cover: Column
    months: Column
    log_survival: Column
    log_discount: Column

    def months_with_lgd_above(self, lgd: Decimal) -> Column:
        """Count the initial months in which the unsecured share of the opening balance exceeds ``lgd``."""
        balance_ratio = self.cover / (self.balance * float(1 - lgd))
        annuity_term = (
            F.log1p(balance_ratio * F.expm1(self.months * self.log_discount))
            / self.log_discount
        )
        remaining_term = F.when(
            self.log_discount == 0, balance_ratio * self.months
        ).otherwise(annuity_term)
        return (
            F.when(
                (self.balance <= 0) | (self.cover >= self.balance * float(1 - lgd)), 0
            )
            .when(self.cover <= 0, self.months)
            .otherwise(clamp(self.months - F.floor(remaining_term), 0, self.months))
        )

    def expected_loss(
        self,
        horizon: Column,
        months_at_cap: Column,
        months_above_floor: Column,
        policy: ProvisionPolicy = STANDARD_POLICY,
    ) -> Column:
        """Return the discounted ECL over ``horizon`` months, given month counts from :meth:`months_with_lgd_above`."""
        end_months = [
            F.least(months_at_cap, horizon),
            F.least(months_above_floor, horizon),
            horizon,
        ]
        weights = [policy.lgd_cap - 1, 1 - policy.lgd_floor, policy.lgd_floor]
        weighted_exposure = sum(
            float(weight) * self._exposure(end)
            for weight, end in zip(weights, end_months)
        )
        return self.balance * weighted_exposure - self.cover * (
            self._chance(end_months[1]) - self._chance(end_months[0])
        )

    def _chance(self, months: Column) -> Column:
        """Sum the discounted marginal PDs over the first ``months`` months."""
        first_term = -F.expm1(self.log_survival) * F.exp(self.log_discount)
        return first_term * _geometric_sum(
            self.log_survival + self.log_discount, months
        )

    def _exposure(self, months: Column) -> Column:
        """Like :meth:`_chance`, with each month weighted by the outstanding share of the balance."""
        survival_sum = _geometric_sum(self.log_survival, months)
        log_final_survival = months * self.log_survival
        straight_line = (
            -F.expm1(log_final_survival)
            - (survival_sum - 1 - (months - 1) * F.exp(log_final_survival))
            / self.months
        )
        repayment_offset = (
            -F.expm1(self.log_survival)
            * F.exp((self.months + 1.0) * self.log_discount)
            * survival_sum
        )
        annuity_exposure = (repayment_offset - self._chance(months)) / F.expm1(
            self.months * self.log_discount
        )
        return F.when(self.log_discount == 0, straight_line).otherwise(annuity_exposure)


def _geometric_sum(log_ratio: Column, num_terms: Column) -> Column:
    return F.when(log_ratio == 0, num_terms).otherwise(
        F.expm1(num_terms * log_ratio) / F.expm1(log_ratio)
    )
