"""The three rule sets that flag enriched transactions, and the features they read.

Rules are named boolean columns over one feature table, so that the same features feed
the classifiers (``is_fraud``), the per-rule hit tables and the coverage reports. A NULL
condition never flags: every rule is wrapped so that NULL reads as false.

Static rules (A1-A5) look at the row, its user and two facts about the user's history:
its position in the user's sequence and how many of the user's rows fall in the 24 hours
up to it. Velocity rules (B1-B4) use trailing counts of meaningful (over 10 dollars)
declines, cash-machine withdrawals and foreign card use. Adaptive rules (C1-C4) compare a
row with baselines over the user's whole history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import AMOUNT_DECIMAL, is_foreign, nonnull_true
from ledgerwatch.operators.timeline import Running, Trailing, user_timeline

# Merchant category codes treated as risky for card-not-present outbound payments (rule A4):
# money transfer, direct marketing, dating, gambling, non-bank financial, commuter transport,
# telephone services and subscription marketing.
REMOTE_RISK_MCCS = (4829, 5967, 7273, 7995, 6051, 4111, 4814, 5962)

# Merchant category codes screened for declined card-not-present payments: cash machines,
# money transfer, miscellaneous retail, gambling, direct marketing, dating, non-bank financial.
SCREEN_MCCS = (6011, 4829, 5999, 7995, 5967, 7273, 6051)

DAY = 86_400



def amount() -> Column:
    return F.col("amount_usd")


def ttype() -> Column:
    return F.col("transactions_type")


def state() -> Column:
    return F.col("transactions_state")


def direction() -> Column:
    return F.col("direction")


def mcc() -> Column:
    return F.col("ea_merchant_mcc")


@dataclass(frozen=True)
class Rule:
    rule_id: str
    name: str
    condition: Callable[[], Column]

    def column(self) -> Column:
        return nonnull_true(self.condition())


@dataclass(frozen=True)
class StaticThresholds:
    min_amount: float = 50.0
    min_earlier_rows: int = 2
    burst_seconds: int = DAY
    burst_rows: int = 2


@dataclass(frozen=True)
class VelocityThresholds:
    meaningful_amount: float = 10.0
    decline_seconds: int = 5 * DAY
    decline_count: int = 25
    atm_seconds: int = 3 * DAY
    atm_count: int = 8
    cross_border_seconds: int = 90 * DAY
    cross_border_count: int = 10
    cross_border_factor: float = 2.0
    large_transfer: float = 5000.0


@dataclass(frozen=True)
class AdaptiveThresholds:
    decline_seconds: int = 5 * DAY
    decline_count: int = 15
    decline_min_amount: float = 10.0
    atm_seconds: int = 3 * DAY
    cross_border_seconds: int = 90 * DAY
    cross_border_factor: float = 2.5
    cross_border_min_amount: float = 200.0
    atm_count: int = 5
    atm_min_amount: float = 250.0
    transfer_factor: float = 5.0
    transfer_min_amount: float = 500.0
    min_past_declines: int = 5


def static_rules(th: StaticThresholds = StaticThresholds()) -> list[Rule]:
    return [
        Rule(
            "A1",
            "missing_mcc",
            lambda: mcc().isNull()
            & ttype().isNotNull()
            & ~ttype().isin("TRANSFER", "TOPUP", "EXCHANGE", "FEE")
            & (amount() > th.min_amount),
        ),
        Rule(
            "A2",
            "declined_with_history",
            lambda: (state() == "DECLINED")
            & (F.col("seq_position") > th.min_earlier_rows)
            & ~ttype().isin("TRANSFER", "TOPUP", "EXCHANGE")
            & (amount() > th.min_amount),
        ),
        Rule(
            "A3",
            "foreign_card_use",
            lambda: is_foreign() & ttype().isin("CARD_PAYMENT", "ATM") & (amount() > th.min_amount),
        ),
        Rule(
            "A4",
            "remote_risky_merchant",
            lambda: (F.coalesce(F.col("ea_cardholderpresence"), F.lit("FALSE")) == "FALSE")
            & (direction() == "OUTBOUND")
            & (amount() > th.min_amount)
            & mcc().isin(*REMOTE_RISK_MCCS),
        ),
        Rule(
            "A5",
            "declined_transfer_burst",
            lambda: (state() == "DECLINED")
            & (ttype() == "TRANSFER")
            & (amount() > th.min_amount)
            & (F.col("rows_24h") >= th.burst_rows),
        ),
    ]


def velocity_rules(th: VelocityThresholds = VelocityThresholds()) -> list[Rule]:
    return [
        Rule("B1", "decline_velocity", lambda: F.col("declined_over10_5d") >= th.decline_count),
        Rule(
            "B2",
            "cross_border_spike",
            lambda: (F.col("cross_border_over10_90d") >= th.cross_border_count)
            & (F.col("cross_border_over10_90d") > th.cross_border_factor * F.col("user_mean_cross_border_over10")),
        ),
        Rule("B3", "atm_velocity", lambda: (ttype() == "ATM") & (F.col("atm_over10_3d") >= th.atm_count)),
        Rule(
            "B4",
            "large_outbound_transfer",
            lambda: ttype().isin("TRANSFER", "WIRE_TRANSFER") & (direction() == "OUTBOUND") & (amount() > th.large_transfer),
        ),
    ]


def adaptive_rules(th: AdaptiveThresholds = AdaptiveThresholds()) -> list[Rule]:
    return [
        Rule(
            "C1",
            "decline_burst",
            lambda: (F.col("declined_5d") >= th.decline_count) & (amount() > th.decline_min_amount),
        ),
        Rule(
            "C2",
            "atm_cross_border",
            lambda: (ttype() == "ATM")
            & (F.col("cross_border_90d") > F.col("avg_cross_border_threshold"))
            & (amount() > th.cross_border_min_amount),
        ),
        Rule(
            "C3",
            "rapid_atm",
            lambda: (ttype() == "ATM") & (F.col("atm_3d") >= th.atm_count) & (amount() > th.atm_min_amount),
        ),
        Rule(
            "C4",
            "outsized_transfer",
            lambda: ttype().isin("TRANSFER", "WIRE_TRANSFER")
            & (direction() == "OUTBOUND")
            & (amount() > th.transfer_factor * F.col("avg_txn_amount"))
            & (amount() > th.transfer_min_amount)
            & (F.col("past_declined_count") > th.min_past_declines),
        ),
    ]


RULE_SETS = ("static", "velocity", "adaptive")

# Columns the rules and their history features read; selecting them before the features
# are built keeps the rest of a wide row out of the shuffle.
RULE_INPUT_COLUMNS = (
    "transaction_id",
    "user_id",
    "transactions_type",
    "amount_usd",
    "transactions_state",
    "ea_cardholderpresence",
    "ea_merchant_mcc",
    "ea_merchant_country",
    "direction",
    "created_date",
    "country",
)


def screening_features(
    enriched: DataFrame,
    sets: Sequence[str] = RULE_SETS,
    static: StaticThresholds = StaticThresholds(),
    velocity: VelocityThresholds = VelocityThresholds(),
    adaptive: AdaptiveThresholds = AdaptiveThresholds(),
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add to each enriched row the history features the chosen rule sets read.

    All features of all chosen sets come from one pass of ``user_timeline``, so screening
    with the three rule sets shuffles the enriched rows once.

    Columns added, by set:
      static   - seq_position, rows_24h
      velocity - declined_over10_5d, atm_over10_3d, cross_border_over10_90d,
                 user_mean_cross_border_over10
      adaptive - declined_5d, atm_3d, cross_border_90d, avg_txn_amount,
                 past_declined_count, avg_cross_border_threshold
    Per-user baselines are NULL for rows with a NULL user_id.
    """
    foreign = is_foreign()
    trailing: list[Trailing] = []
    totals: dict[str, Column] = {}
    trailing_totals: list[str] = []
    position = None
    if "static" in sets:
        position = "seq_position"
        trailing.append(Trailing("rows_24h", static.burst_seconds))
    if "velocity" in sets:
        big = amount() > velocity.meaningful_amount
        trailing += [
            Trailing("declined_over10_5d", velocity.decline_seconds, (state() == "DECLINED") & big),
            Trailing("atm_over10_3d", velocity.atm_seconds, (ttype() == "ATM") & big),
            Trailing("cross_border_over10_90d", velocity.cross_border_seconds, foreign & big),
        ]
        trailing_totals.append("cross_border_over10_90d")
    if "adaptive" in sets:
        trailing += [
            Trailing("declined_5d", adaptive.decline_seconds, state() == "DECLINED"),
            Trailing("atm_3d", adaptive.atm_seconds, ttype() == "ATM"),
            Trailing("cross_border_90d", adaptive.cross_border_seconds, foreign),
        ]
        trailing_totals.append("cross_border_90d")
        totals = {
            "_amount_total": amount().cast(AMOUNT_DECIMAL),
            "_amount_n": F.when(amount().isNotNull(), F.lit(1)).otherwise(F.lit(0)),
            "_declined_n": F.when(state() == "DECLINED", F.lit(1)).otherwise(F.lit(0)),
        }
    featured = user_timeline(
        enriched,
        trailing=trailing,
        position=position,
        user_totals=totals,
        trailing_user_totals=trailing_totals,
        user_rows="_user_rows" if trailing_totals else None,
        bucket_seconds=bucket_seconds,
    )
    known = F.col("user_id").isNotNull()
    derived: dict[str, Column] = {}
    if "velocity" in sets:
        derived["user_mean_cross_border_over10"] = F.when(
            known, F.col("cross_border_over10_90d_user_total") / F.col("_user_rows")
        )
    if "adaptive" in sets:
        derived["avg_txn_amount"] = F.when(
            known, F.try_divide(F.col("_amount_total").cast("double"), F.col("_amount_n"))
        )
        derived["past_declined_count"] = F.when(known, F.col("_declined_n").cast("long"))
        derived["avg_cross_border_threshold"] = F.when(
            known,
            F.col("cross_border_90d_user_total") / F.col("_user_rows") * F.lit(adaptive.cross_border_factor),
        )
    featured = featured.withColumns(derived)
    helpers = [c for c in featured.columns if c.startswith("_") or c.endswith("_user_total")]
    return featured.drop(*helpers)


def rule_flags(features: DataFrame, rules: Sequence[Rule], prefix_lower: bool = True) -> dict[str, Column]:
    """Boolean hit column per rule, named by the lower-cased rule id (a1, b2, ...)."""
    return {(r.rule_id.lower() if prefix_lower else r.rule_id): r.column() for r in rules}


def any_flag(rules: Sequence[Rule]) -> Column:
    """1 when any rule holds, else 0: the first-match CASE of the rule sets collapses to this."""
    hit = F.lit(False)
    for r in rules:
        hit = hit | r.column()
    return F.when(hit, F.lit(1)).otherwise(F.lit(0)).cast("int")


__all__ = [
    "REMOTE_RISK_MCCS",
    "SCREEN_MCCS",
    "Rule",
    "StaticThresholds",
    "VelocityThresholds",
    "AdaptiveThresholds",
    "static_rules",
    "velocity_rules",
    "adaptive_rules",
    "screening_features",
    "rule_flags",
    "any_flag",
    "Running",
]
