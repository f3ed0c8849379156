"""Conformed (silver) tables: typed, keyed and de-duplicated feed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from staffwell import schema as S
from staffwell.functions.parsing import (
    ZIP_WIDTH,
    compact_date,
    integer_part,
    iso_date,
    number_or_null,
    number_or_zero,
    padded_key,
    scrub_text,
)
from staffwell.operators.quality import keep_first, split_repeated, split_valid, validate_staffing

DERIVED_STAFFING = ("CCN", "Total_Nurse_Hours", "Total_Contract_Hours", "Nurse_Hours_Per_Resident_Day")


def scrub_strings(df: DataFrame) -> DataFrame:
    """Remove every double quote from each text column, then trim spaces."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: scrub_text(c) for c in text})


def daily_totals() -> dict[str, Column]:
    """The columns that follow from a day's typed hours and census."""
    total = F.col("Hrs_RN") + F.col("Hrs_LPN") + F.col("Hrs_CNA")
    return {
        "Total_Nurse_Hours": total,
        "Total_Contract_Hours": F.col("Hrs_RN_ctr") + F.col("Hrs_LPN_ctr") + F.col("Hrs_CNA_ctr"),
        "Nurse_Hours_Per_Resident_Day": F.when(F.col("MDScensus") > 0, total / F.col("MDScensus")).otherwise(F.lit(0.0)),
    }


def type_staffing(valid: DataFrame) -> DataFrame:
    """Type valid staffing rows and add the key and daily totals.

    Columns keep their feed order (STATE becomes State, trimmed); columns the
    rules do not know pass through unchanged. CCN and the daily totals are
    appended.
    """
    out = []
    for name in valid.columns:
        if name == "STATE":
            out.append(F.trim(F.col("STATE")).alias("State"))
        elif name == "WorkDate":
            out.append(compact_date("WorkDate").alias("WorkDate"))
        elif name == "MDScensus":
            out.append(number_or_null("MDScensus").alias("MDScensus"))
        elif name in S.TYPED_HOURS:
            out.append(number_or_zero(name).alias(name))
        else:
            out.append(F.col(name))
    return valid.select(*out, padded_key("PROVNUM").alias("CCN")).withColumns(daily_totals())


def staffing_survivor_order(columns: list[str]) -> list[str]:
    """State, census, the nine typed hours, then every other column in order."""
    first = ["State", "MDScensus", *S.TYPED_HOURS]
    rest = [c for c in columns if c not in first and c not in ("CCN", "WorkDate") and c not in DERIVED_STAFFING]
    return first + rest


def staffing_days(valid: DataFrame) -> DataFrame:
    """Valid staffing rows, typed; one per CCN and WorkDate, chosen by the survivor order.

    Only rows of facility-days that were submitted more than once are shuffled. Valid
    work dates have one spelling each, so their text tells days apart.
    """
    single, repeated = split_repeated(valid, [padded_key("PROVNUM"), "WorkDate"])
    typed = type_staffing(repeated)
    return type_staffing(single).union(keep_first(typed, ["CCN", "WorkDate"], staffing_survivor_order(typed.columns)))


def silver_staffing(raw: DataFrame) -> DataFrame:
    """Valid staffing rows, typed and de-duplicated per facility-day."""
    valid, _ = split_valid(validate_staffing(raw))
    return staffing_days(valid)


# Raw columns that determine the daily measures: the rule inputs, the state
# and the nine typed hours.
MEASURE_INPUTS = ("PROVNUM", "STATE", "WorkDate", "MDScensus", *S.TYPED_HOURS)


def silver_measures(raw: DataFrame) -> DataFrame:
    """The measure columns of silver staffing, reading only the columns they need.

    Returns CCN, WorkDate, State, MDScensus, the nine typed hours and the daily
    totals and HPRD, with exactly the values of `silver_staffing`: its survivor
    order starts with State, census and the nine hours, so rows that tie on
    those eleven keys carry identical measures and the remaining tie-breakers
    cannot change them. Pruning the other 20 text columns before the scan and
    the shuffle is something the optimizer cannot infer by itself.
    """
    valid, _ = split_valid(validate_staffing(raw.select(*MEASURE_INPUTS)))
    typed = type_staffing(valid)
    first = ["State", "MDScensus", *S.TYPED_HOURS]
    return keep_first(typed, ["CCN", "WorkDate"], first).drop("PROVNUM")


def conform_providers(raw: DataFrame) -> DataFrame:
    """Provider rows as the twelve dimension columns, before de-duplication.

    Text is scrubbed first. Rows without a facility key are dropped (a blank key
    is never padded into zeros).
    """
    s = scrub_strings(raw)
    rows = s.select(
        padded_key(S.PROVIDER_KEY).alias("CCN"),
        F.col("Provider_Name"),
        F.col("City_Town").alias("City"),
        F.col("State"),
        F.lpad(F.col("ZIP_Code"), ZIP_WIDTH, "0").alias("ZIP_Code"),
        F.col("County_Parish").alias("County"),
        F.col("Ownership_Type"),
        F.coalesce(integer_part("Number_of_Certified_Beds"), F.lit(0)).alias("Certified_Beds"),
        number_or_null("Total_nursing_staff_turnover").alias("Total_Nursing_Turnover_Pct"),
        number_or_null("Registered_Nurse_turnover").alias("RN_Turnover_Pct"),
        number_or_null("Latitude").alias("Latitude"),
        number_or_null("Longitude").alias("Longitude"),
    )
    return rows.filter(F.col("CCN").isNotNull())


def silver_providers(raw: DataFrame) -> DataFrame:
    """The facility dimension: one row per CCN, first by its twelve columns."""
    return keep_first(conform_providers(raw), ["CCN"], S.PROVIDER_COLUMNS[1:])


def silver_citations(raw: DataFrame) -> DataFrame:
    """Conformed citations; every row with a facility key is kept, repeats too."""
    s = scrub_strings(raw)
    rows = s.select(
        padded_key(S.CITATION_KEY).alias("CCN"),
        iso_date("Survey_Date").alias("Survey_Date"),
        integer_part("Deficiency_Tag_Number").alias("Deficiency_Tag_Number"),
        F.col("Scope_Severity_Code"),
        F.col("Deficiency_Description"),
        F.col("Deficiency_Category"),
        integer_part("Inspection_Cycle").alias("Inspection_Cycle"),
        F.col("Standard_Deficiency").alias("Is_Standard_Deficiency"),
        F.col("Complaint_Deficiency").alias("Is_Complaint_Deficiency"),
    )
    return rows.filter(F.col("CCN").isNotNull())
