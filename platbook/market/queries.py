"""Query entry points that compute market statistics from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from platbook.market import (
    financing,
    histories,
    prices,
    resales,
    study_file,
    taxation,
    volumes,
)
from platbook.plans.entities import (
    FORECLOSURE,
    MORTGAGE,
    get_current_parcels,
    get_properties_with_dates,
    priced_deeds,
    sales,
    get_yearly_assessments,
)
from platbook.records import PARCEL
from platbook.sources.data_folder import DataFolder
from platbook.storage.table_store import TableStore


def market_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard research sample: deduplicated single-parcel deeds with a price."""
    return sales(DataFolder(spark, data_dir)).select(
        "trans_id", PARCEL, "zip", "fips", "sale_date", "price"
    )


def home_sales_study_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned home sales with building attributes and return each document's screening outcome."""
    store = TableStore.in_scratch(spark)
    study_file.build_study_file(DataFolder(spark, data_dir), store)
    return store.read(study_file.OUTCOMES)


def combined_sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge recorder and assessor sales into one deduplicated history."""
    data = DataFolder(spark, data_dir)
    return histories.combined_sale_history(
        sales(data), histories.extract_assessor_sales(data)
    )


def multi_parcel_price_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each multi-parcel deed's price across its parcels."""
    return histories.multi_parcel_price_allocation(DataFolder(spark, data_dir))


def parcel_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per parcel and year, forward-filling the latest sale."""
    return histories.parcel_year_panel(sales(DataFolder(spark, data_dir)))


def building_state_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sales that predate the current building's construction or renovation, where its attributes do not apply."""
    data = DataFolder(spark, data_dir)
    return histories.building_state_at_sale(sales(data), data)


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each sale with the parcel's previous sale and compute the holding period and return."""
    return resales.repeat_sale_pairs(sales(DataFolder(spark, data_dir)))


def flip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate and median price ratio of flips (resales within a year) by ZIP and year."""
    return resales.flip_rates(sales(DataFolder(spark, data_dir)))


def top_appreciating_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five ZIPs per county by repeat-sale appreciation rate."""
    return resales.top_appreciating_zips(sales(DataFolder(spark, data_dir)))


def holding_time_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate holding period survival curves per county, right-censoring owners who have not yet sold."""
    return resales.holding_time_survival(sales(DataFolder(spark, data_dir)))


def zip_year_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sale prices by ZIP and year, including the year-over-year change."""
    return prices.zip_year_prices(sales(DataFolder(spark, data_dir)))


def trailing_median_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing twelve-month median price per county and month."""
    return prices.trailing_median_prices(sales(DataFolder(spark, data_dir)))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose price is an outlier for their ZIP and year."""
    return prices.price_outliers(sales(DataFolder(spark, data_dir)))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate deed price quantiles for each county, per year and over all years."""
    return prices.approx_price_quantiles(priced_deeds(DataFolder(spark, data_dir)))


def bootstrap_price_intervals(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Compute the median price per county and year with a 95% bootstrap confidence interval."""
    return prices.bootstrap_price_intervals(
        sales(DataFolder(spark, data_dir)), seed=seed
    )


def sales_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly sales to the ZIP, county, state and overall levels in one table."""
    return volumes.sales_volume_rollup(sales(DataFolder(spark, data_dir)))


def turnover_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of assessed parcels sold per ZIP and year."""
    data = DataFolder(spark, data_dir)
    return volumes.turnover_rates(sales(data), get_current_parcels(data))


def housing_stock_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize building age bands, size, garages and pools by ZIP and land use."""
    return volumes.housing_stock_profile(DataFolder(spark, data_dir))


def cash_purchase_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of purchases made without a mortgage, by ZIP and year."""
    data = DataFolder(spark, data_dir)
    return financing.cash_purchase_share(
        sales(data), get_properties_with_dates(data, MORTGAGE)
    )


def foreclosure_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each foreclosure to the parcel's next sale and compare its price with the prior sale price."""
    data = DataFolder(spark, data_dir)
    return financing.foreclosure_outcomes(
        sales(data), get_properties_with_dates(data, FORECLOSURE)
    )


def sales_with_assessment_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to the assessment in effect at the time of sale."""
    data = DataFolder(spark, data_dir)
    return taxation.sales_with_assessment_at_sale(
        sales(data), get_yearly_assessments(data)
    )


def assessment_ratio_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure assessment level, uniformity and regressivity per county and year."""
    data = DataFolder(spark, data_dir)
    return taxation.assessment_ratio_study(sales(data), data["asmt_history"])


def effective_tax_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tax bills to recent prices by price quintile, to show whether cheaper properties pay higher rates."""
    data = DataFolder(spark, data_dir)
    return taxation.effective_tax_rates(sales(data), get_current_parcels(data))
