"""Facilities compared with those around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwell.plans.storage import checkpointed

EARTH_KM = 6371.0
# A cell is this part of the radius wide; the finer, the fewer pairs need an exact distance.
CELLS_PER_RADIUS = 16
# Kilometres by which distances within boxes may be off; nearer to the radius than that, pairs are measured.
MARGIN_KM = 1e-6

AXES = ("x", "y", "z")
CELL = [f"cell_{a}" for a in AXES]


def great_circle_km(a: str, b: str) -> Column:
    """Distance between the points `a` and `b`, structs of `lat` and `lon` in radians."""
    half = lambda angle: F.pow(F.sin((F.col(f"{b}.{angle}") - F.col(f"{a}.{angle}")) / 2), 2)
    h = half("lat") + F.cos(f"{a}.lat") * F.cos(f"{b}.lat") * half("lon")
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _placed(sites: DataFrame, radius_km: float) -> DataFrame:
    """Add the point in space, in km, and the cell of a cubic grid; space has neither poles nor a 180th meridian."""
    lat, lon = F.radians("Latitude"), F.radians("Longitude")
    points = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    placed = sites.withColumn("at", F.struct(lat.alias("lat"), lon.alias("lon"))).withColumns({a: p * EARTH_KM for a, p in points.items()})
    return placed.withColumns({c: F.floor(F.col(a) * (CELLS_PER_RADIUS / radius_km)) for a, c in zip(AXES, CELL)})


def _cell_pairs(placed: DataFrame, radius_km: float) -> DataFrame:
    """Pairs of occupied cells that may hold neighbours; `whole` if all their facilities are.

    Cells meet in the 27 coarse cells, one radius wide, around each.
    """
    extent = [f(a).alias(f"{n}_{a}") for a in AXES for n, f in (("low", F.min), ("high", F.max))]
    totals = [F.count(F.lit(1)).alias("n"), F.sum("hprd").alias("hprd"), F.sum("contractor_pct").alias("pct")]
    cells = checkpointed(placed.groupBy(*CELL).agg(*extent, *totals))
    coarse = [F.floor(F.col(c) / CELLS_PER_RADIUS) for c in CELL]
    steps = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    around = cells.select("*", *[k.alias(f"near_{a}") for a, k in zip(AXES, coarse)])
    for a in AXES:
        around = around.withColumn("step", F.explode(steps)).withColumn(f"near_{a}", F.col(f"near_{a}") + F.col("step")).drop("step")
    other = cells.select(*[F.col(c).alias(f"other_{c}") for c in cells.columns], *[k.alias(f"near_{a}") for a, k in zip(AXES, coarse)])
    pairs = around.join(other, [f"near_{a}" for a in AXES])
    least, most = F.lit(0.0), F.lit(0.0)
    for a in AXES:
        up, down = F.col(f"other_low_{a}") - F.col(f"high_{a}"), F.col(f"low_{a}") - F.col(f"other_high_{a}")
        least = least + F.pow(F.greatest(up, down, F.lit(0.0)), 2)
        most = most + F.pow(F.greatest(F.col(f"other_high_{a}") - F.col(f"low_{a}"), F.col(f"high_{a}") - F.col(f"other_low_{a}")), 2)
    straight = 2 * EARTH_KM * F.sin(F.lit(radius_km / 2 / EARTH_KM))
    kept = pairs.where(F.sqrt(least) <= straight + MARGIN_KM).withColumn("whole", F.sqrt(most) <= straight - MARGIN_KM)
    return kept.select(*CELL, *[f"other_{c}" for c in (*CELL, "n", "hprd", "pct")], "whole")


def local_market_staffing(profile: DataFrame, dim: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Each facility's HPRD and contractor share next to the means of the other facilities within `radius_km`.

    Facilities without a profile or valid coordinates are left out, also as
    neighbours. Where all facilities of two cells are neighbours, the cells' sums
    are added up; only cells at the rim of the circle are joined facility by
    facility. So a crowded city costs no pair for each two of its facilities.
    """
    valid = F.col("Latitude").between(-90, 90) & F.col("Longitude").between(-180, 180)
    sites = dim.where(valid).select("CCN", "Provider_Name", "State", "Latitude", "Longitude").join(profile.select("CCN", "hprd", "contractor_pct"), "CCN")
    placed = checkpointed(_placed(sites, radius_km))
    pairs = checkpointed(_cell_pairs(placed, radius_km))
    sums = [F.sum(f"other_{c}").alias(f"sum_{c}") for c in ("n", "hprd", "pct")]
    inside = pairs.where("whole").groupBy(*CELL).agg(*sums)
    here = placed.select("CCN", "at", *CELL)
    there = placed.select(F.col("at").alias("other_at"), F.lit(1).alias("other_n"), F.col("hprd").alias("other_hprd"), F.col("contractor_pct").alias("other_pct"), *[F.col(c).alias(f"other_{c}") for c in CELL])
    rim = pairs.where("not whole").select(*CELL, *[f"other_{c}" for c in CELL])
    measured = here.join(rim, CELL).join(there, [f"other_{c}" for c in CELL]).where(great_circle_km("at", "other_at") <= radius_km)
    outside = measured.groupBy("CCN").agg(*[s.alias(f"rim_{c}") for c, s in zip(("n", "hprd", "pct"), sums)])
    # A facility is in its own cell, whose sums it is taken out of.
    total = lambda name, own: F.col(f"sum_{name}") - own + F.coalesce(f"rim_{name}", F.lit(0))
    count = total("n", F.lit(1))
    return placed.join(inside, CELL).join(outside, "CCN", "left").select(
        "CCN", "Provider_Name", "State", "hprd", "contractor_pct",
        count.cast("bigint").alias("neighbours"),
        F.when(count > 0, total("hprd", F.col("hprd")) / count).alias("area_hprd"),
        F.when(count > 0, total("pct", F.col("contractor_pct")) / count).alias("area_contractor_pct"),
    )
