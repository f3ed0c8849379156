"""Named questions over a folder of raw feeds.

Each function takes a SparkSession and the folder holding the raw feed tables
and returns a lazy DataFrame: the feeds are validated and conformed (silver),
rolled up (gold) and queried in one Catalyst plan, so filters and column
pruning reach the Parquet scans and nothing is materialised in between.
Jobs that write tables live in `staffwell.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwell.operators import citations as cit
from staffwell.operators import dashboard as dash
from staffwell.operators import gold, market, profiling, quality, shifts, silver, surveys
from staffwell.operators import forecast as fc
from staffwell.operators import staffing as st
from staffwell.functions.parsing import compact_date, padded_key
from staffwell.sources.feeds import CITATIONS, PROVIDERS, STAFFING, Feeds

# Defaults for the parameterised questions.
LOW_HPRD_THRESHOLD = 3.0
KEYWORD = "hand hygiene"
PICKED_STATE = "TX"


def silver_staffing_of(spark: SparkSession, folder: str) -> DataFrame:
    return silver.silver_staffing(Feeds(spark, folder).staffing())


def measures_of(spark: SparkSession, folder: str) -> DataFrame:
    """Silver staffing measure columns (same values, fewer columns read)."""
    return silver.silver_measures(Feeds(spark, folder).staffing())


def gold_fact_of(spark: SparkSession, folder: str) -> DataFrame:
    return gold.monthly_fact(measures_of(spark, folder))


def gold_provider_of(spark: SparkSession, folder: str) -> DataFrame:
    return gold.provider_dimension(silver.silver_providers(Feeds(spark, folder).providers()))


def silver_citations_of(spark: SparkSession, folder: str) -> DataFrame:
    return silver.silver_citations(Feeds(spark, folder).citations())


def profile_of(spark: SparkSession, folder: str) -> DataFrame:
    return st.facility_staffing_profile(measures_of(spark, folder))


def _star(spark, folder):
    return gold_fact_of(spark, folder), gold_provider_of(spark, folder)


# --- validation and conformance -------------------------------------------


def staffing_validation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_staffing(Feeds(spark, folder).staffing())


def quarantine_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reason_counts(staffing_validation(spark, folder))


def silver_staffing(spark: SparkSession, folder: str) -> DataFrame:
    return silver_staffing_of(spark, folder)


def silver_provider(spark: SparkSession, folder: str) -> DataFrame:
    return silver.silver_providers(Feeds(spark, folder).providers())


def silver_citations(spark: SparkSession, folder: str) -> DataFrame:
    return silver_citations_of(spark, folder)


def scrub_strings(spark: SparkSession, folder: str) -> DataFrame:
    return silver.scrub_strings(Feeds(spark, folder).providers())


def ccn_normalize(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return profiling.ccn_spellings(f.staffing(), f.providers(), f.citations())


def duplicate_staffing_days(spark: SparkSession, folder: str) -> DataFrame:
    raw = Feeds(spark, folder).staffing()
    valid, _ = quality.split_valid(quality.validate_staffing(raw))
    keyed = valid.withColumns(
        {"_ccn": padded_key("PROVNUM"), "_day": compact_date("WorkDate")}
    )
    _, repeated = quality.split_repeated(keyed, ["_ccn", "_day"])
    report = quality.duplicate_key_report(repeated, ["_ccn", "_day"], valid.columns)
    return report.select(
        report["_ccn"].alias("CCN"),
        report["_day"].alias("WorkDate"),
        "copies",
        "versions",
        (report["copies"] - 1).alias("discarded"),
    )


def provider_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    rows = silver.conform_providers(Feeds(spark, folder).providers())
    return quality.duplicate_key_report(rows, ["CCN"], list(rows.columns))


def feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return profiling.feed_profile({STAFFING: f.staffing(), PROVIDERS: f.providers(), CITATIONS: f.citations()})


# --- gold -------------------------------------------------------------------


def gold_monthly_staffing(spark: SparkSession, folder: str) -> DataFrame:
    return gold_fact_of(spark, folder)


def gold_provider(spark: SparkSession, folder: str) -> DataFrame:
    return gold_provider_of(spark, folder)


# --- dashboard ---------------------------------------------------------------


def state_list(spark: SparkSession, folder: str) -> DataFrame:
    return dash.state_list(gold_provider_of(spark, folder))


def facility_list(spark: SparkSession, folder: str) -> DataFrame:
    return dash.facility_list(gold_provider_of(spark, folder))


def facility_list_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """The facilities to pick from once a state is chosen."""
    return dash.facility_list(gold_provider_of(spark, folder), PICKED_STATE)


def staffing_detail(spark: SparkSession, folder: str) -> DataFrame:
    return dash.staffing_detail(*_star(spark, folder))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return dash.kpi_summary(*_star(spark, folder))


def hprd_trend(spark: SparkSession, folder: str) -> DataFrame:
    return dash.hprd_trend(*_star(spark, folder))


def hours_mix(spark: SparkSession, folder: str) -> DataFrame:
    return dash.hours_mix(*_star(spark, folder))


def contractor_share_series(spark: SparkSession, folder: str) -> DataFrame:
    return dash.contractor_share_series(*_star(spark, folder))


def top_contractor_share(spark: SparkSession, folder: str) -> DataFrame:
    return dash.top_contractor_share(*_star(spark, folder))


def facility_contractor_means(spark: SparkSession, folder: str) -> DataFrame:
    return dash.facility_contractor_means(*_star(spark, folder))


def occupancy_vs_hprd(spark: SparkSession, folder: str) -> DataFrame:
    return dash.occupancy_vs_hprd(*_star(spark, folder))


def top_contract_hours(spark: SparkSession, folder: str) -> DataFrame:
    return dash.top_contract_hours(*_star(spark, folder))


def facility_contract_hours(spark: SparkSession, folder: str) -> DataFrame:
    return dash.facility_contract_hours(*_star(spark, folder))


def state_ownership_summary(spark: SparkSession, folder: str) -> DataFrame:
    return dash.state_ownership_summary(*_star(spark, folder))


# --- staffing analytics ----------------------------------------------------------


def state_monthly_hprd(spark: SparkSession, folder: str) -> DataFrame:
    return st.state_monthly_hprd(measures_of(spark, folder))


def ownership_monthly_hprd(spark: SparkSession, folder: str) -> DataFrame:
    return st.ownership_monthly_hprd(measures_of(spark, folder), gold_provider_of(spark, folder))


def national_monthly_staffing(spark: SparkSession, folder: str) -> DataFrame:
    return st.national_monthly_staffing(measures_of(spark, folder))


def staffing_by_county(spark: SparkSession, folder: str) -> DataFrame:
    return st.staffing_by_county(silver_staffing_of(spark, folder))


def contractor_reliance_by_role(spark: SparkSession, folder: str) -> DataFrame:
    return st.contractor_reliance_by_role(measures_of(spark, folder))


def hours_component_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return st.hours_component_mismatch(measures_of(spark, folder))


def facility_staffing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile_of(spark, folder)


def facility_quarter_staffing(spark: SparkSession, folder: str) -> DataFrame:
    return st.facility_quarter_staffing(measures_of(spark, folder))


def weekend_weekday_hprd(spark: SparkSession, folder: str) -> DataFrame:
    return st.weekend_weekday_hprd(measures_of(spark, folder))


def low_hprd_days(spark: SparkSession, folder: str) -> DataFrame:
    return st.low_hprd_days(measures_of(spark, folder), LOW_HPRD_THRESHOLD)


def facility_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return st.facility_reporting_gaps(measures_of(spark, folder))


def rolling_7day_hprd(spark: SparkSession, folder: str) -> DataFrame:
    return st.rolling_7day_hprd(measures_of(spark, folder))


def hprd_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return st.hprd_month_over_month(gold_fact_of(spark, folder))


def hprd_rank_in_state(spark: SparkSession, folder: str) -> DataFrame:
    return st.hprd_rank_in_state(gold_fact_of(spark, folder))


def hprd_quantiles_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return st.hprd_quantiles_by_state(gold_fact_of(spark, folder))


def approx_hprd_quantiles_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return st.approx_hprd_quantiles_by_state(gold_fact_of(spark, folder))


def staffing_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return shifts.staffing_level_shifts(measures_of(spark, folder))


# --- facilities and providers ----------------------------------------------------


def hprd_next_month_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """One forecast per facility, from all its days whatever state they were reported under."""
    days = measures_of(spark, folder).withColumn("State", F.lit(None).cast("string"))
    return fc.next_month_hprd(gold.monthly_fact(days))


# --- citations ---------------------------------------------------------------------


def citations_per_facility(spark: SparkSession, folder: str) -> DataFrame:
    return cit.citations_per_facility(silver_citations_of(spark, folder))


def citation_severity_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return cit.citation_severity_by_state(silver_citations_of(spark, folder), gold_provider_of(spark, folder))


def citation_survey_types(spark: SparkSession, folder: str) -> DataFrame:
    return cit.citation_survey_types(Feeds(spark, folder).citations())


def top_deficiency_tags(spark: SparkSession, folder: str) -> DataFrame:
    return cit.top_deficiency_tags(silver_citations_of(spark, folder))


def repeat_deficiency_tags(spark: SparkSession, folder: str) -> DataFrame:
    return cit.repeat_deficiency_tags(silver_citations_of(spark, folder))


def citation_category_by_cycle(spark: SparkSession, folder: str) -> DataFrame:
    return cit.citation_category_by_cycle(silver_citations_of(spark, folder))


def citation_keyword_search(spark: SparkSession, folder: str) -> DataFrame:
    return cit.citation_keyword_search(silver_citations_of(spark, folder), KEYWORD)


def citations_vs_staffing(spark: SparkSession, folder: str) -> DataFrame:
    return cit.citations_vs_staffing(profile_of(spark, folder), silver_citations_of(spark, folder))


def staffing_before_survey(spark: SparkSession, folder: str) -> DataFrame:
    return surveys.staffing_before_survey(measures_of(spark, folder), silver_citations_of(spark, folder))


def local_market_staffing(spark: SparkSession, folder: str) -> DataFrame:
    return market.local_market_staffing(profile_of(spark, folder), gold_provider_of(spark, folder))
