"""Inspection citation analytics over silver citations.

Citations are skewed per facility; every question here is a grouped count,
planned as partial + final aggregation (distinct counts add one more
map-side-combined level), so a heavily cited facility never lands whole in a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwell import schema as S
from staffwell.functions.parsing import padded_key
from staffwell.operators.silver import scrub_strings


def _yes(flag: str) -> Column:
    return F.upper(F.col(flag)) == F.lit("Y")


def citations_per_facility(citations: DataFrame) -> DataFrame:
    return citations.groupBy("CCN").agg(
        F.count(F.lit(1)).alias("citations"),
        F.count(F.when(_yes("Is_Standard_Deficiency"), F.lit(1))).alias("standard"),
        F.count(F.when(_yes("Is_Complaint_Deficiency"), F.lit(1))).alias("complaint"),
        F.count_distinct("Survey_Date").alias("surveys"),
        F.max("Survey_Date").alias("latest_survey"),
    )


def citation_severity_by_state(citations: DataFrame, dim: DataFrame) -> DataFrame:
    rows = citations.join(dim.select("CCN", "State"), "CCN", "inner")
    return rows.groupBy("State", "Scope_Severity_Code").agg(
        F.count(F.lit(1)).alias("citations"), F.count_distinct("CCN").alias("facilities")
    )


def citation_survey_types(raw: DataFrame) -> DataFrame:
    """Citations and cited facilities per state and survey type, both as the citation feed names them."""
    rows = scrub_strings(raw.select(S.CITATION_KEY, "State", "Survey_Type")).withColumn("CCN", padded_key(S.CITATION_KEY))
    return (
        rows.where(F.col("CCN").isNotNull())
        .groupBy("State", "Survey_Type")
        .agg(F.count(F.lit(1)).alias("citations"), F.count_distinct("CCN").alias("facilities"))
    )


def tag_counts(citations: DataFrame) -> DataFrame:
    return (
        citations.filter(F.col("Deficiency_Tag_Number").isNotNull())
        .groupBy("Deficiency_Tag_Number")
        .agg(F.count(F.lit(1)).alias("citations"), F.count_distinct("CCN").alias("facilities"))
    )


def top_deficiency_tags(citations: DataFrame, n: int = 20) -> DataFrame:
    """The `n` most cited tags, ties broken by the smaller tag."""
    return tag_counts(citations).orderBy(F.col("citations").desc(), F.col("Deficiency_Tag_Number").asc()).limit(n)


def repeat_deficiency_tags(citations: DataFrame) -> DataFrame:
    """Facility and tag pairs cited in two or more inspection cycles."""
    rows = citations.filter(F.col("Deficiency_Tag_Number").isNotNull() & F.col("Inspection_Cycle").isNotNull())
    g = rows.groupBy("CCN", "Deficiency_Tag_Number").agg(
        F.count_distinct("Inspection_Cycle").alias("cycles"),
        F.count(F.lit(1)).alias("citations"),
        F.min("Inspection_Cycle").alias("latest_cycle"),
    )
    return g.filter(F.col("cycles") >= 2)


def citation_category_by_cycle(citations: DataFrame) -> DataFrame:
    return citations.groupBy("Deficiency_Category", "Inspection_Cycle").agg(
        F.count(F.lit(1)).alias("citations"), F.count_distinct("CCN").alias("facilities")
    )


def citation_keyword_search(citations: DataFrame, phrase: str) -> DataFrame:
    """Citations whose finding text contains `phrase`, both lower-cased."""
    if not phrase:
        raise ValueError("phrase must be non-empty text")
    hit = F.lower(F.col("Deficiency_Description")).contains(F.lower(F.lit(phrase)))
    return citations.filter(hit).select("CCN", "Survey_Date", "Deficiency_Tag_Number", "Deficiency_Description")


def citations_vs_staffing(profile: DataFrame, citations: DataFrame) -> DataFrame:
    """Each staffing facility's intensity and share next to its citation count."""
    counts = citations.groupBy("CCN").agg(F.count(F.lit(1)).alias("citations"))
    rows = profile.select("CCN", "hprd", "contractor_pct").join(counts, "CCN", "left")
    return rows.select("CCN", "hprd", "contractor_pct", F.coalesce("citations", F.lit(0)).alias("citations"))
