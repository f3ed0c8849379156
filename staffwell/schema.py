"""Column names of the raw feeds and of the published tables.

The raw feed names are those of the public CMS exports (Payroll Based Journal
daily nurse staffing, Nursing Home Provider Information, Health Deficiencies),
with runs of spaces, `/` and parentheses written as `_`.
"""

from __future__ import annotations

# Payroll Based Journal daily staffing: the eight nursing roles, in feed order.
STAFFING_ROLES = ("RNDON", "RNadmin", "RN", "LPNadmin", "LPN", "CNA", "NAtrn", "MedAide")

STAFFING_ID_COLUMNS = (
    "PROVNUM",
    "PROVNAME",
    "CITY",
    "STATE",
    "COUNTY_NAME",
    "COUNTY_FIPS",
    "CY_Qtr",
    "WorkDate",
    "MDScensus",
)
STAFFING_HOUR_COLUMNS = tuple(
    f"Hrs_{role}{suffix}" for role in STAFFING_ROLES for suffix in ("", "_emp", "_ctr")
)
STAFFING_COLUMNS = STAFFING_ID_COLUMNS + STAFFING_HOUR_COLUMNS

# The nine hour columns typed in silver (direct-care RN, LPN and CNA hours,
# total, employee and contractor), in the order used to pick a survivor.
TYPED_HOURS = (
    "Hrs_RN",
    "Hrs_LPN",
    "Hrs_CNA",
    "Hrs_RN_emp",
    "Hrs_RN_ctr",
    "Hrs_LPN_emp",
    "Hrs_LPN_ctr",
    "Hrs_CNA_emp",
    "Hrs_CNA_ctr",
)
CONTRACT_HOURS = ("Hrs_RN_ctr", "Hrs_LPN_ctr", "Hrs_CNA_ctr")
DIRECT_CARE_ROLES = ("RN", "LPN", "CNA")

# Provider Information snapshot columns, in feed order.
PROVIDER_FEED_COLUMNS = (
    "CMS_Certification_Number_CCN",
    "Provider_Name",
    "Provider_Address",
    "City_Town",
    "State",
    "ZIP_Code",
    "County_Parish",
    "Ownership_Type",
    "Number_of_Certified_Beds",
    "Average_Number_of_Residents_per_Day",
    "Provider_Type",
    "Legal_Business_Name",
    "Date_First_Approved_to_Provide_Medicare_and_Medicaid_Services",
    "Overall_Rating",
    "Total_nursing_staff_turnover",
    "Registered_Nurse_turnover",
    "Latitude",
    "Longitude",
    "Processing_Date",
)

# Health Deficiencies (citations) columns, in feed order.
CITATION_FEED_COLUMNS = (
    "CMS_Certification_Number_CCN",
    "Provider_Name",
    "State",
    "Survey_Date",
    "Survey_Type",
    "Deficiency_Prefix",
    "Deficiency_Category",
    "Deficiency_Tag_Number",
    "Deficiency_Description",
    "Scope_Severity_Code",
    "Deficiency_Corrected",
    "Correction_Date",
    "Inspection_Cycle",
    "Standard_Deficiency",
    "Complaint_Deficiency",
    "Infection_Control_Inspection_Deficiency",
    "Citation_under_IDR",
    "Processing_Date",
)

PROVIDER_KEY = "CMS_Certification_Number_CCN"
CITATION_KEY = "CMS_Certification_Number_CCN"

# Silver provider dimension: output name -> raw provider column.
PROVIDER_COLUMNS = (
    "CCN",
    "Provider_Name",
    "City",
    "State",
    "ZIP_Code",
    "County",
    "Ownership_Type",
    "Certified_Beds",
    "Total_Nursing_Turnover_Pct",
    "RN_Turnover_Pct",
    "Latitude",
    "Longitude",
)

CITATION_COLUMNS = (
    "CCN",
    "Survey_Date",
    "Deficiency_Tag_Number",
    "Scope_Severity_Code",
    "Deficiency_Description",
    "Deficiency_Category",
    "Inspection_Cycle",
    "Is_Standard_Deficiency",
    "Is_Complaint_Deficiency",
)

FACT_KEYS = ("CCN", "State", "Year_Month")
FACT_MEASURES = (
    "Avg_Daily_Census",
    "Total_Nurse_Hours",
    "Total_RN_Hours",
    "Total_LPN_Hours",
    "Total_CNA_Hours",
    "Total_Contract_Hours",
    "Monthly_HPRD",
    "Contractor_Hour_Pct",
)
FACT_COLUMNS = FACT_KEYS + FACT_MEASURES

# Quarantine reasons, in the order the rules are tried.
MISSING_PROVIDER_NUM = "MISSING_PROVIDER_NUM"
INVALID_WORK_DATE = "INVALID_WORK_DATE"
INVALID_CENSUS_VALUE = "INVALID_CENSUS_VALUE"

# Table names of the warehouse layers.
QUARANTINE_TABLE = "daily_nurse_staffing_bad_records"
SILVER_STAFFING_TABLE = "silver_daily_nurse_staffing"
SILVER_PROVIDER_TABLE = "silver_dim_provider"
SILVER_CITATIONS_TABLE = "silver_health_citations"
GOLD_FACT_TABLE = "fact_gold_monthly_staffing"
GOLD_PROVIDER_TABLE = "dim_gold_provider"
