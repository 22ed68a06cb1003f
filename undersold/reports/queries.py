"""Report queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from undersold.plans.discounts import summarize_discounts
from undersold.plans.inputs import InputTables
from undersold.plans.price_index import STANDARD_SERIES, prepare_index
from undersold.reports import alternatives, breakdowns, controls, holdings, market, risk
from undersold.session import materialize


def discount_segment_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean discounts by nation, property type, tenure and year, with all subtotals."""
    return breakdowns.segment_cube(InputTables(spark, folder).resales())


def discount_quarterly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean discount per nation and quarter, with a rolling one-year mean."""
    return breakdowns.quarterly_trend(InputTables(spark, folder).resales())


def discount_by_holding_period(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize discounts by holding period in years, including and excluding gains."""
    return breakdowns.summarize_by_holding_period(InputTables(spark, folder).resales())


def discount_by_value_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize discounts by expected value decile within each nation."""
    return breakdowns.summarize_by_value_decile(InputTables(spark, folder).resales())


def discount_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact dispersion and tail statistics of discounts per nation and property type."""
    return breakdowns.summarize_distribution(InputTables(spark, folder).resales())


def district_discount_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank districts within each nation by mean discount, with standard errors."""
    return breakdowns.rank_districts(InputTables(spark, folder).resales())


def deepest_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten resales with the largest discounts per nation and year."""
    return breakdowns.top_discounted_resales(InputTables(spark, folder).resales())


def discount_rule_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the regional mean's sensitivity to the price floor and minimum holding period."""
    inputs = InputTables(spark, folder)
    return alternatives.rule_sensitivity(inputs.sales, inputs.market)


def discounts_local_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each resale's discount using its district-level index, where one is published."""
    inputs = InputTables(spark, folder)
    payloads = inputs.table("hpi_payloads")
    district_index = materialize(prepare_index(payloads, series=STANDARD_SERIES))
    return alternatives.reprice_by_district(inputs.resales(), district_index)


def comparable_sales_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each possibly forced sale with recent ordinary sales of the same type and town."""
    return alternatives.discount_to_comparables(InputTables(spark, folder).sales)


def category_transition_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare forced resale discounts against a baseline of ordinary resales."""
    return controls.compare_transitions(InputTables(spark, folder).indexed_pairs())


def index_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the indexed previous price against ordinary resales, by nation and years held."""
    return controls.backtest_index(InputTables(spark, folder).indexed_pairs())


def post_sale_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether a home recovers its indexed value at the next sale after a forced sale."""
    return controls.trace_recovery(InputTables(spark, folder).indexed_pairs())


def quick_resale_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Find consecutive quick resales of an address, which the holding-period rule excludes."""
    return holdings.find_quick_chains(InputTables(spark, folder).sales)


def forced_resale_incidence(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate cumulative incidence of forced resale after an ordinary purchase, by years held."""
    inputs = InputTables(spark, folder)
    return holdings.forced_incidence(inputs.sales, inputs.areas)


def monthly_market_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly district volume, possibly forced share, median price and annual growth."""
    return market.district_months(InputTables(spark, folder).sales)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate price percentiles per nation, year and sale category."""
    return market.estimate_price_percentiles(InputTables(spark, folder).located_sales())


def approx_distinct_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the annual and cumulative distinct count of homes sold per nation."""
    return market.estimate_homes_sold(InputTables(spark, folder).located_sales())


def property_valuations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each home's market value and forced sale value as of the latest index month."""
    inputs = InputTables(spark, folder)
    summary = summarize_discounts(inputs.resales())
    return market.value_properties(inputs.sales, inputs.market, summary)


def index_series_drawdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Find the maximum drawdown and recovery month for each region and index series."""
    payloads = InputTables(spark, folder).table("hpi_payloads")
    return risk.find_drawdowns(prepare_index(payloads, any_case=True))


def forced_sale_stress_test(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate forced sale losses against purchase prices, now and after the maximum drawdown."""
    inputs = InputTables(spark, folder)
    resales = materialize(
        inputs.resales().select("region", "discount", "discount_conservative")
    )
    homes = market.value_properties(
        inputs.sales, inputs.market, summarize_discounts(resales)
    )
    return risk.stress_forced_sales(homes, resales, inputs.market.index_rows())
