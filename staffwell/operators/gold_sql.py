"""Reference SQL (DuckDB dialect) for the gold fact and provider dimension.

DuckDB divides decimals as doubles, so exact half-up rounding is stated with
integer arithmetic on values scaled to millionths:
``sign(n) * ((2 * |n| * 10^p + d) // (2 * d)) / 10^p``.
"""

from __future__ import annotations

from staffwell.operators.silver_sql import SILVER_PROVIDER_SQL, SILVER_STAFFING_SQL


def micro(x: str) -> str:
    """A double as an exact integer count of millionths."""
    return f"CAST(CAST({x} AS DECIMAL(18,6)) * 1000000 AS HUGEINT)"


def half_up(n: str, d: str, places: int = 2, scale: int = 1) -> str:
    """SQL for `scale * n / d` rounded half up to `places`; 0.0 unless d > 0."""
    unit = 10**places
    whole = f"((2 * abs({n}) * {scale * unit} + ({d})) // (2 * ({d})))"
    return (
        f"(CASE WHEN ({d}) > 0 THEN (CASE WHEN ({n}) < 0 THEN -{whole} ELSE {whole} END) / {float(unit)} "
        f"ELSE 0.0 END)"
    )


def sum_half_up(n: str, places: int = 2) -> str:
    """A sum of millionths rounded half up to `places`, as double."""
    return half_up(n, "1000000", places)


GOLD_MONTHLY_STAFFING_SQL = f"""
WITH s AS ({SILVER_STAFFING_SQL}),
r AS (
  SELECT CCN, State, strftime(WorkDate, '%Y-%m') AS Year_Month,
    CAST(count(*) AS HUGEINT) AS days,
    sum({micro('MDScensus')}) AS census,
    sum({micro('Total_Nurse_Hours')}) AS nurse,
    sum({micro('Hrs_RN')}) AS rn,
    sum({micro('Hrs_LPN')}) AS lpn,
    sum({micro('Hrs_CNA')}) AS cna,
    sum({micro('Total_Contract_Hours')}) AS contract
  FROM s GROUP BY ALL
)
SELECT CCN, State, Year_Month,
  {half_up('census', 'days * 1000000')} AS Avg_Daily_Census,
  {sum_half_up('nurse')} AS Total_Nurse_Hours,
  {sum_half_up('rn')} AS Total_RN_Hours,
  {sum_half_up('lpn')} AS Total_LPN_Hours,
  {sum_half_up('cna')} AS Total_CNA_Hours,
  {sum_half_up('contract')} AS Total_Contract_Hours,
  {half_up('nurse', 'census')} AS Monthly_HPRD,
  {half_up('contract', 'nurse', scale=100)} AS Contractor_Hour_Pct
FROM r
"""

GOLD_PROVIDER_SQL = SILVER_PROVIDER_SQL

FACILITY_COUNTS_BY_PERIOD_SQL = f"""
WITH f AS (
  SELECT CCN, State, unnest([Year_Month, left(Year_Month, 4) || 'Q' || ((right(Year_Month, 2)::INT + 2) // 3), left(Year_Month, 4), 'all']) AS period
  FROM ({GOLD_MONTHLY_STAFFING_SQL}) g
)
SELECT false AS all_states, State, period, count(DISTINCT CCN) AS facilities, count(*) AS fact_rows FROM f GROUP BY State, period
UNION ALL
SELECT true, NULL, period, count(DISTINCT CCN), count(*) FROM f GROUP BY period
"""
