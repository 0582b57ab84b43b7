"""Scores behind the call sheet and the lead ranking, as column expressions.

Two related models exist and are kept apart:

* The call-sheet model (``call_*``) works on zero-filled inputs: engagement
  from recency and interaction count, lifetime value from size, revenue
  potential and historical conversion, and a fit score by campaign.
* The lead-ranking model (``lead_*``) adds a bonus per interaction kind
  (calls, emails, meetings), caps engagement at 10, and adds a revenue bonus to
  fit.  Its inputs are not zero-filled: a null or NaN input inside a
  ``min(10, ...)`` term counts as the full 10, which is what ``least`` does.
  With ``null_as_zero`` a blank input counts as 0 instead.

Every component score is rounded to 2 places on its exact value; the weighted
score is rounded on the scaled double (see ``rounding``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.dates import days_between
from quotaflow.functions.rounding import round_exact, round_scaled_even

# Campaign fit points: the named campaigns score 8, 7 and 6; any other or none scores 5.
CAMPAIGN_FIT = {
    "Subscription Winback": 8.0,
    "Expired with Payment": 7.0,
    "Acquisition Winback": 6.0,
}
DEFAULT_FIT = 5.0

# Tier labels by tier number.
TIER_LABELS = {1: "High", 2: "Medium", 3: "Standard"}

# Next-action texts, in rule order (the dashes are U+2014).
ACTION_CLOSE = "Schedule demo / close call"
ACTION_FOLLOW_UP = "Follow-up call — warm lead"
ACTION_REENGAGE = "Re-engage: personalized email + value prop"
ACTION_WINBACK = "Winback sequence — email drip"
ACTION_STANDARD = "Standard outreach call"

# Days used by the next-action rules when there is no contact date.
NO_CONTACT_DAYS = 999


@dataclass(frozen=True)
class ScoreSettings:
    """Weights and tier thresholds of the weighted score (weights are not normalised)."""

    weight_engagement: float = 0.40
    weight_ltv: float = 0.35
    weight_fit: float = 0.25
    tier_1_threshold: float = 7.0
    tier_2_threshold: float = 4.5
    default_capacity: int = 25


DEFAULT_SETTINGS = ScoreSettings()


def _d(x: float) -> Column:
    return F.lit(float(x))


def not_nan(c: Column) -> Column:
    """NaN becomes null, so it never wins a comparison (Spark orders NaN above all numbers)."""
    return F.when(~F.isnan(c), c)


def zero_filled(c: Column) -> Column:
    """Null, NaN and text that is no number become 0."""
    return F.coalesce(F.nanvl(c.try_cast("double"), F.lit(0.0)), F.lit(0.0))


def recency(days: Column) -> Column:
    return F.greatest(F.lit(0.0), F.lit(10.0) - days / F.lit(5.0))


def frequency(interactions: Column) -> Column:
    return F.least(F.lit(10.0), interactions / F.lit(2.0))


def call_engagement_score(last_contact: Column, interactions: Column, as_of: Column) -> Column:
    """0 without a contact date, else R2(recency*0.6 + frequency*0.4); may exceed 10."""
    days = days_between(last_contact, as_of)
    raw = recency(days) * _d(0.6) + frequency(interactions) * _d(0.4)
    return F.when(last_contact.isNull(), F.lit(0.0)).otherwise(round_exact(raw, 2))


def interaction_kinds(*counts: Column) -> Column:
    """How many of the given interaction counts are above 0."""
    total = F.lit(0)
    for c in counts:
        total = total + F.when(c > 0, F.lit(1)).otherwise(F.lit(0))
    return total


def lead_engagement_score(
    last_contact: Column, interactions: Column, kinds: Column, as_of: Column, null_as_zero: bool = False
) -> Column:
    """0 without a contact date, else R2(min(10, recency*0.5 + frequency*0.3 + 0.5*kinds))."""
    days = days_between(last_contact, as_of)
    interactions = zero_filled(interactions) if null_as_zero else interactions
    raw = recency(days) * _d(0.5) + frequency(interactions) * _d(0.3) + _d(0.5) * kinds.cast("double")
    return F.when(last_contact.isNull(), F.lit(0.0)).otherwise(round_exact(F.least(F.lit(10.0), raw), 2))


def ltv_score(
    company_size: Column, revenue_potential: Column, conversion_rate: Column, null_as_zero: bool = False
) -> Column:
    """R2(min(10, size/100)*0.40 + min(10, revenue/10000)*0.35 + min(10, rate*10)*0.25); no lower bound."""
    inputs = company_size, revenue_potential, conversion_rate
    return round_exact(_ltv_raw(*map(zero_filled, inputs) if null_as_zero else inputs), 2)


def call_fit_score(campaign: Column) -> Column:
    """Campaign fit: exact campaign names score per ``CAMPAIGN_FIT``, anything else 5."""
    expr = None
    for name, points in CAMPAIGN_FIT.items():
        expr = (F.when if expr is None else expr.when)(campaign == F.lit(name), _d(points))
    return expr.otherwise(_d(DEFAULT_FIT))


def lead_fit_score(campaign: Column, revenue_potential: Column) -> Column:
    """Campaign fit plus 1 when revenue potential is above 5000, at most 10."""
    bonus = F.when(not_nan(revenue_potential.cast("double")) > F.lit(5000.0), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.least(F.lit(10.0), call_fit_score(campaign) + bonus)


def weighted_score(engagement: Column, ltv: Column, fit: Column, settings: ScoreSettings = DEFAULT_SETTINGS) -> Column:
    """N2(E*w_e + L*w_l + F*w_f) over the rounded components, left to right."""
    raw = engagement * _d(settings.weight_engagement) + ltv * _d(settings.weight_ltv) + fit * _d(settings.weight_fit)
    return round_scaled_even(raw, 2)


def assign_tier(score: Column, settings: ScoreSettings = DEFAULT_SETTINGS) -> Column:
    """1 at or above the first threshold, 2 at or above the second, else 3."""
    return (
        F.when(score >= _d(settings.tier_1_threshold), F.lit(1))
        .when(score >= _d(settings.tier_2_threshold), F.lit(2))
        .otherwise(F.lit(3))
        .cast("bigint")
    )


def tier_label(tier: Column) -> Column:
    expr = None
    for number, label in TIER_LABELS.items():
        expr = (F.when if expr is None else expr.when)(tier == F.lit(number), F.lit(label))
    return expr


def next_action(engagement: Column, ltv: Column, last_contact: Column, as_of: Column) -> Column:
    """First matching rule over the rounded engagement and LTV and days since contact."""
    days = F.coalesce(days_between(last_contact, as_of), F.lit(NO_CONTACT_DAYS).cast("bigint"))
    return (
        F.when((engagement >= 7) & (ltv >= 7), F.lit(ACTION_CLOSE))
        .when((engagement >= 5) & (days <= 14), F.lit(ACTION_FOLLOW_UP))
        .when((ltv >= 7) & (engagement < 5), F.lit(ACTION_REENGAGE))
        .when(days > 30, F.lit(ACTION_WINBACK))
        .otherwise(F.lit(ACTION_STANDARD))
    )


def percent_rate_exact(part: Column, whole: Column) -> Column:
    """R1(part/whole*100), 0 when ``whole`` is 0 (daily and campaign rates)."""
    return F.when(whole == 0, F.lit(0.0)).otherwise(
        round_exact(part.cast("double") / whole.cast("double") * F.lit(100.0), 1)
    )


def percent_rate_scaled(part: Column, whole: Column) -> Column:
    """N1(part/whole*100), null when ``whole`` is 0 (weekly and monthly trends)."""
    return F.when(whole != 0, round_scaled_even(part.cast("double") / whole.cast("double") * F.lit(100.0), 1))


# Staged forms.  Each step is its own projection: Catalyst keeps a costly
# column that later steps use more than once (parsed dates, day counts, raw
# scores) as a separate projection instead of copying its expression into
# every use, so whole-stage code stays small and each value is computed once.

def _ltv_raw(company_size: Column, revenue_potential: Column, conversion_rate: Column) -> Column:
    return (
        F.least(F.lit(10.0), company_size.cast("double") / F.lit(100.0)) * _d(0.40)
        + F.least(F.lit(10.0), revenue_potential.cast("double") / F.lit(10000.0)) * _d(0.35)
        + F.least(F.lit(10.0), conversion_rate.cast("double") * F.lit(10.0)) * _d(0.25)
    )


def _finish(df: DataFrame, settings: ScoreSettings, score_name: str) -> DataFrame:
    df = df.withColumn(
        "_w_raw",
        F.col("Engagement_Score") * _d(settings.weight_engagement)
        + F.col("LTV_Score") * _d(settings.weight_ltv)
        + F.col("Fit_Score") * _d(settings.weight_fit),
    )
    return df.withColumn(score_name, not_nan(round_scaled_even(F.col("_w_raw"), 2))).drop("_w_raw")


def with_call_scores(
    df: DataFrame, as_of: Column, settings: ScoreSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``Engagement_Score``, ``LTV_Score``, ``Fit_Score``, ``Combined_Score`` and ``Tier``.

    Expects cleaned inputs: ``Last_Contact`` parsed, the four numbers zero-filled.
    ``LTV_Score`` and ``Fit_Score`` do not depend on ``as_of``; when the input
    already has them (see ``with_static_call_scores``) they are kept.
    """
    if "LTV_Score" not in df.columns or "Fit_Score" not in df.columns:
        df = with_static_call_scores(df)
    lc = F.col("Last_Contact")
    staged = df.withColumn("_days", days_between(lc, as_of))
    staged = staged.withColumn(
        "_e_raw", recency(F.col("_days")) * _d(0.6) + frequency(F.col("Total_Interactions")) * _d(0.4)
    )
    staged = staged.withColumn(
        "Engagement_Score", F.when(lc.isNull(), F.lit(0.0)).otherwise(round_exact(F.col("_e_raw"), 2))
    ).drop("_days", "_e_raw")
    staged = _finish(staged, settings, "Combined_Score")
    return staged.withColumn("Tier", assign_tier(F.col("Combined_Score"), settings))


def with_static_call_scores(df: DataFrame) -> DataFrame:
    """Add the call-sheet scores that do not depend on the scoring date: ``LTV_Score`` and ``Fit_Score``."""
    staged = df.withColumn(
        "_l_raw", _ltv_raw(F.col("Company_Size"), F.col("Revenue_Potential"), F.col("Historical_Conversion_Rate"))
    )
    return staged.withColumn("LTV_Score", round_exact(F.col("_l_raw"), 2)).withColumn(
        "Fit_Score", call_fit_score(F.col("Campaign_Type"))
    ).drop("_l_raw")


def with_lead_scores(
    df: DataFrame,
    last_contact: Column,
    as_of: Column,
    settings: ScoreSettings = DEFAULT_SETTINGS,
    null_as_zero: bool = False,
) -> DataFrame:
    """Add ``Engagement_Score``, ``LTV_Score``, ``Fit_Score``, ``Priority_Score`` and ``Next_Action``.

    A missing scoring column counts as 0.  A null or NaN value inside a
    ``min(10, ...)`` term counts as 10, or as 0 with ``null_as_zero``.
    """
    def num(name: str) -> Column:
        if name not in df.columns:
            return F.lit(0.0)
        return zero_filled(F.col(name)) if null_as_zero else F.col(name).cast("double")

    kinds = interaction_kinds(*[F.col(c) for c in ("Calls", "Emails", "Meetings") if c in df.columns])
    staged = df.withColumn("_lc", last_contact)
    staged = staged.withColumn("_days", days_between(F.col("_lc"), as_of))
    staged = staged.withColumn(
        "_e_raw",
        F.least(
            F.lit(10.0),
            recency(F.col("_days")) * _d(0.5) + frequency(num("Total_Interactions")) * _d(0.3)
            + _d(0.5) * kinds.cast("double"),
        ),
    ).withColumn("_l_raw", _ltv_raw(num("Company_Size"), num("Revenue_Potential"), num("Historical_Conversion_Rate")))
    staged = staged.withColumn(
        "Engagement_Score", F.when(F.col("_lc").isNull(), F.lit(0.0)).otherwise(round_exact(F.col("_e_raw"), 2))
    ).withColumn("LTV_Score", round_exact(F.col("_l_raw"), 2)).withColumn(
        "Fit_Score", lead_fit_score(F.col("Campaign_Type"), num("Revenue_Potential"))
    )
    staged = _finish(staged, settings, "Priority_Score")
    days = F.coalesce(F.col("_days"), F.lit(NO_CONTACT_DAYS).cast("bigint"))
    e, ltv = F.col("Engagement_Score"), F.col("LTV_Score")
    action = (
        F.when((e >= 7) & (ltv >= 7), F.lit(ACTION_CLOSE))
        .when((e >= 5) & (days <= 14), F.lit(ACTION_FOLLOW_UP))
        .when((ltv >= 7) & (e < 5), F.lit(ACTION_REENGAGE))
        .when(days > 30, F.lit(ACTION_WINBACK))
        .otherwise(F.lit(ACTION_STANDARD))
    )
    return staged.withColumn("Next_Action", action).drop("_lc", "_days", "_e_raw", "_l_raw")
