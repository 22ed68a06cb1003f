"""Distinguish true repossessions from the buy-to-let and company purchases in category b.

The register doesn't label them. Ordinary sales serve as a control group for how market prices vary
around their expected value, and repossessions don't sell above that value. The category b sales
with discounts below the control median therefore give an estimate of the market-price share, and
the excess of discounted sales is attributed to repossessions. If category b has the same
distribution as the control group, there is no excess and no repossessions are identified.

The holding period and a quick resale adjust the odds by how over-represented they are in the excess.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    floor,
    lit,
    log,
    try_divide,
    when,
    year,
)

from undersold.audits.register import DEAL_KEY, filter_deal_candidates
from undersold.functions.dates import whole_months_between
from undersold.functions.numbers import deterministic_sum
from undersold.functions.pricing import discount
from undersold.models.mixture import PLAUSIBLE_DISCOUNTS
from undersold.operators.joins import Dimension
from undersold.operators.windows import SplitWindow
from undersold.plans.eligibility import above_price_floor, is_forced, is_ordinary
from undersold.plans.enrich import Market
from undersold.plans.pairs import index_pairs
from undersold.plans.sales import ADDRESS_KEY, HISTORY_ORDER, PRICING_COLUMNS
from undersold.rules import DEFAULT_RULES, Rules
from undersold.session import stage

REPOSSESSION = "repossession"
# Valuation methods for a sale's expected price, in order of preference.
BASES = ("previous_sale", "comparables")
MIN_COMPARABLES = 3
MIN_SALES = 30

_COMPARABLE_KEY = ("district", "property_type", "year")
_HOLDING_MONTH_BOUNDARIES = (0, 12, 36, 96)
_QUICK_RESALE_MONTHS = 12
_NUM_CIRCUMSTANCES = 2 * (len(_HOLDING_MONTH_BOUNDARIES) + 2)
_BIN_WIDTH = 0.02
_NUM_BINS = round((PLAUSIBLE_DISCOUNTS[1] - PLAUSIBLE_DISCOUNTS[0]) / _BIN_WIDTH) + 1
# An excess is significant only if it is at least this many standard errors above zero.
_MIN_STANDARD_ERRORS = 3
# Prior strength: a stratum with this many sales weights its own share and the overall one equally.
_PRIOR_SALES = 400
_PROBABILITY_SCHEMA = pa.schema(
    {
        "basis": pa.string(),
        "circumstance": "int32",
        "bin": "int32",
        "forced_probability": "double",
    }
)


def gather_evidence(
    sales: DataFrame, market: Market, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one row of features per ordinary or possibly forced transaction.

    ``discount`` is measured against the property's previous ordinary sale, indexed forward, or
    else against the other ordinary sales of its district, type and year; ``basis`` records which.
    ``is_deal`` flags portfolio deals: several properties with the same postcode, price and date.
    """
    transactions = stage(sales.select(*PRICING_COLUMNS).distinct(), "transactions")
    window = SplitWindow(transactions, ADDRESS_KEY, HISTORY_ORDER)
    window_cols = {f"{name}_lag": window.lag(name) for name in PRICING_COLUMNS}
    window_cols["transfer_date_lead"] = window.lead("transfer_date")
    has_address = col("full_address").isNotNull()
    sale_date = col("transfer_date")
    history = window.with_columns(
        {n: when(has_address, v) for n, v in window_cols.items()}
    )
    history = index_pairs(history.filter(is_ordinary() | is_forced()), market, rules)

    has_valid_price = above_price_floor(rules.price_floor)
    is_comparable = (has_valid_price & is_ordinary()).eqNullSafe(True)
    comparables = (
        transactions.filter(is_comparable)
        .groupBy("district", "property_type", year(sale_date).alias("year"))
        .agg(
            F.count("*").alias("others"),
            deterministic_sum(log("price")).alias("log_total"),
        )
    )
    history = history.withColumn("year", year(sale_date))
    history = Dimension.computed(comparables, _COMPARABLE_KEY).join(
        history, costly=True
    )
    deals = filter_deal_candidates(transactions, rules).groupBy(*DEAL_KEY)
    deals = deals.agg((F.min("full_address") != F.max("full_address")).alias("is_deal"))
    history = Dimension.computed(deals.filter("is_deal"), DEAL_KEY).join(
        history, costly=True
    )

    peer_count = col("others") - is_comparable.cast("int")
    log_total = col("log_total") - when(is_comparable, log("price")).otherwise(0.0)
    has_valid_previous = is_ordinary("_lag") & (col("price_lag") > rules.price_floor)
    resale_discount = when(has_valid_price & has_valid_previous, col("discount"))
    peer_price = when(
        has_valid_price & (peer_count >= MIN_COMPARABLES), exp(log_total / peer_count)
    )
    peer_discount = discount(peer_price, col("price"))
    basis = when(resale_discount.isNotNull(), BASES[0]).when(
        peer_discount.isNotNull(), BASES[1]
    )
    return history.select(
        "transaction_id",
        "region",
        is_forced().alias("is_candidate"),
        basis.alias("basis"),
        coalesce(resale_discount, peer_discount).alias("discount"),
        whole_months_between(col("transfer_date_lag"), sale_date).alias("months_held"),
        whole_months_between(sale_date, col("transfer_date_lead")).alias(
            "months_to_next"
        ),
        (is_forced() & col("is_deal").isNotNull()).alias("is_deal"),
    )


def identify_repossessions(features: DataFrame) -> DataFrame:
    """Assign a ``verdict`` and a ``forced_probability`` to each candidate from ``gather_evidence``.

    The verdict is ``portfolio_deal``, ``repossession`` if the probability exceeds 0.5,
    ``market_price``, or ``undecided`` with a ``reason``: ``no_valuation``, ``implausible_price``
    or ``too_few_sales``.
    """
    low, high = PLAUSIBLE_DISCOUNTS
    is_plausible = col("discount").between(low, high)
    holding_bin = sum(
        (col("months_held") > edge).cast("int") for edge in _HOLDING_MONTH_BOUNDARIES
    )
    is_quick_resale = (col("months_to_next") <= _QUICK_RESALE_MONTHS).eqNullSafe(True)
    discount_bin = floor((col("discount") - low) / _BIN_WIDTH).cast("int")
    bin_cols = {
        "circumstance": 2 * coalesce(holding_bin + 1, lit(0))
        + is_quick_resale.cast("int"),
        "bin": when(is_plausible & ~col("is_deal"), discount_bin),
    }
    features = stage(features.withColumns(bin_cols), "evidence")
    lookup = _fit_probabilities(features.filter(col("bin").isNotNull()))

    probability = when(col("is_deal"), 0.0).otherwise(col("forced_probability"))
    verdict = (
        when(col("is_deal"), "portfolio_deal")
        .when(probability > 0.5, REPOSSESSION)
        .when(probability <= 0.5, "market_price")
        .otherwise("undecided")
    )
    reason = (
        when(col("discount").isNull(), "no_valuation")
        .when(~is_plausible, "implausible_price")
        .otherwise("too_few_sales")
    )
    scored = features.filter("is_candidate").join(
        broadcast(lookup), ["basis", *bin_cols], "left"
    )
    return scored.select(
        "transaction_id",
        "region",
        "basis",
        "discount",
        "months_held",
        "months_to_next",
        probability.alias("forced_probability"),
        verdict.alias("verdict"),
        when(probability.isNull(), reason).alias("reason"),
    )


def summarize_repossessions(classified: DataFrame) -> DataFrame:
    """Return the expected count, share and mean discount of repossessions per region.

    The mean is probability-weighted, so it doesn't depend on a discount threshold. It uses only
    sales valued from their own previous price, as comparables differ too much from the property.
    """
    probability = col("forced_probability")
    weight = when(col("basis") == BASES[0], probability)
    weighted_mean = try_divide(F.sum(weight * col("discount")), F.sum(weight))
    return classified.groupBy("region").agg(
        F.count("*").alias("sale_count"),
        F.count(probability).alias("judged_count"),
        F.sum(probability).alias("expected_repossessions"),
        avg(probability).alias("repossession_share"),
        weighted_mean.alias("repossession_discount"),
    )


def estimate_forced_probabilities(
    control: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Estimate forced-sale probabilities from two histograms by stratum and discount bin."""
    # Smooth each stratum's control distribution towards the pooled one in case it is sparse.
    control_pmf = control + MIN_SALES * control.sum(axis=0) / control.sum()
    control_pmf /= control_pmf.sum(axis=1, keepdims=True)
    sizes = candidates.sum(axis=1)
    in_lower_half = control_pmf.cumsum(axis=1) - control_pmf < 0.5
    observed = (candidates * in_lower_half).sum(axis=1)
    expected = sizes * (control_pmf * in_lower_half).sum(axis=1)

    market_share = (observed.sum() + 1) / (expected.sum() + 1)
    if 1 - market_share < _MIN_STANDARD_ERRORS * np.sqrt(
        1 / sizes.sum() + 1 / control.sum()
    ):
        return np.zeros(candidates.shape)
    stratum_shares = (observed + _PRIOR_SALES / 2 * market_share) / (
        expected + _PRIOR_SALES / 2
    )
    stratum_shares = np.minimum(stratum_shares, 1)[:, None]

    market_counts = (stratum_shares * sizes[:, None] * control_pmf).sum(axis=0)
    forced_rate = np.maximum(
        1 - _decreasing_isotonic_ratio(market_counts, candidates.sum(axis=0)), 0
    )
    forced_rate[in_lower_half.all(axis=0)] = 0
    forced = forced_rate * (1 - stratum_shares) / (1 - market_share)
    market = (1 - forced_rate) * stratum_shares / market_share
    return np.divide(
        forced, forced + market, np.ones(forced.shape), where=forced + market > 0
    )


def _fit_probabilities(features: DataFrame) -> DataFrame:
    """Build a bounded-size probability lookup by basis, stratum (``circumstance``) and bin."""
    counts = np.zeros((len(BASES), 2, _NUM_CIRCUMSTANCES, _NUM_BINS))
    grouped = features.groupBy(
        "basis", col("is_candidate").cast("int"), "circumstance", "bin"
    )
    for basis, *index, count in grouped.count().collect():
        counts[BASES.index(basis), *index] = count
    rows = [
        dict(zip(_PROBABILITY_SCHEMA.names, (basis, *index, probability)))
        for basis, (control, candidates) in zip(BASES, counts)
        if min(control.sum(), candidates.sum()) >= MIN_SALES
        for index, probability in np.ndenumerate(
            estimate_forced_probabilities(control, candidates)
        )
    ]
    return features.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _PROBABILITY_SCHEMA)
    )


def _decreasing_isotonic_ratio(
    numerators: np.ndarray, denominators: np.ndarray
) -> np.ndarray:
    """Return ``numerators / denominators``, made non-increasing by pooling adjacent violators."""
    pools = []
    for pool in np.column_stack([numerators, denominators, np.ones(len(numerators))]):
        while pools and (
            not pools[-1][1] or pool[0] * pools[-1][1] >= pools[-1][0] * pool[1]
        ):
            pool = pool + pools.pop()
        pools.append(pool)
    numerators, denominators, pool_sizes = np.transpose(pools)
    return np.repeat(numerators / denominators, pool_sizes.astype(int))
