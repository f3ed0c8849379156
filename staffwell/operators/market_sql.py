"""Reference SQL (DuckDB dialect) for facilities and their surroundings: every pair is measured."""

from __future__ import annotations

from staffwell.operators.gold_sql import GOLD_PROVIDER_SQL
from staffwell.operators.staffing_sql import FACILITY_STAFFING_PROFILE_SQL

LOCAL_MARKET_STAFFING_SQL = f"""
WITH s AS (
  SELECT d.CCN, d.Provider_Name, d.State, radians(d.Latitude) AS lat, radians(d.Longitude) AS lon, p.hprd, p.contractor_pct
  FROM ({GOLD_PROVIDER_SQL}) d JOIN ({FACILITY_STAFFING_PROFILE_SQL}) p ON d.CCN = p.CCN
  WHERE d.Latitude BETWEEN -90 AND 90 AND d.Longitude BETWEEN -180 AND 180
)
SELECT a.CCN, a.Provider_Name, a.State, a.hprd, a.contractor_pct, count(b.CCN) AS neighbours,
  avg(b.hprd) AS area_hprd, avg(b.contractor_pct) AS area_contractor_pct
FROM s a LEFT JOIN s b ON a.CCN <> b.CCN AND 2 * 6371 * asin(sqrt(least(1,
  power(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * power(sin((b.lon - a.lon) / 2), 2)))) <= 50
GROUP BY ALL
"""
