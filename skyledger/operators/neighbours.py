"""Exact nearest-neighbour search over cities, with no distance limit and no all-pairs comparison.

Positions are points on the unit sphere, indexed in a hierarchical grid of cubic cells. Each level is four times
finer than the previous one.

1. Deduplicate co-located cities into one site. They are each other's neighbours and need no search.
2. Find the level at which a site is the only one in its cell. Another site in the parent cell bounds its search radius.
3. Probe the cells that cover this radius. They are about as wide as the radius, so there are at most 27.

Sites that search at the same level are about one cell apart, so each site is probed by a bounded number of others
per level. Candidate pairs therefore grow linearly with the number of cities, regardless of clustering.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    lag,
    lead,
    least,
    row_number,
    struct,
)

from skyledger.functions.exact import exact_mean
from skyledger.functions.geo import AXES, chord_distance, great_circle_km, unit_vector
from skyledger.operators.keys import force_shuffle_join
from skyledger.operators.locations import get_city_coordinates
from skyledger.session import checkpoint

# Level 0 is a single cell enclosing the sphere. Positions are snapped to a lattice far finer than a micrometre, so
# equivalent coordinates for the same place compare equal. The finest level has one cell per lattice point.
_LEVELS = 25
_LATTICE_SIZE = 4 ** (_LEVELS - 1)

# Distances in kilometres that are equal to this many decimal places count as a tie.
_TIE_DECIMALS = 8


def nearest_neighbours(locations: DataFrame) -> DataFrame:
    """Return each city's nearest ``neighbour`` and ``distance_km``, or nulls if it has none. Ties break by name."""
    snapped = struct(
        *(
            expr(f"rint(at.{axis} * {_LATTICE_SIZE}) / {_LATTICE_SIZE} + 0D AS {axis}")
            for axis in AXES
        )
    )
    cities = (
        get_city_coordinates(locations)
        .withColumn("at", unit_vector("latitude", "longitude"))
        .select("city", snapped.alias("at"))
    )
    sites = checkpoint(_get_distinct_sites(cities))
    colocated_pairs = cities.join(sites.filter("second IS NOT NULL"), "at").selectExpr(
        "city", "if(city = first, second, first) AS neighbour", "0D AS distance_km"
    )
    single_city_sites = sites.filter("second IS NULL").selectExpr("first AS city")
    return single_city_sites.join(
        _find_nearest_sites(sites), "city", "left"
    ).unionByName(colocated_pairs)


def compare_with_neighbours(gold: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the mean absolute difference in daily mean temperature between each city and its nearest neighbour.

    Only days on which both cities have a value are included.
    """
    pairs = nearest_neighbours(locations)
    means = gold.filter("day IS NOT NULL AND avg_temperature IS NOT NULL")
    return (
        pairs.join(
            means.selectExpr("city", "day", "avg_temperature AS own"), "city", "left"
        )
        .join(
            means.selectExpr("city AS neighbour", "day", "avg_temperature AS theirs"),
            ["neighbour", "day"],
            "left",
        )
        .groupBy(*pairs.columns)
        .agg(
            count("theirs").alias("shared_days"),
            exact_mean("abs(own - theirs)").alias("mean_abs_difference"),
        )
    )


def _get_distinct_sites(cities: DataFrame) -> DataFrame:
    """Return one row per distinct position, with its ``first`` and ``second`` city in name order."""
    return (
        cities.withColumn(
            "place", row_number().over(Window.partitionBy("at").orderBy("city"))
        )
        .filter("place <= 2")
        .groupBy("at")
        .agg(
            F.min("city").alias("first"),
            expr("max(if(place = 2, city, NULL)) AS second"),
        )
    )


def _axis_index_sql(coordinate: str, level: str = "level") -> str:
    """Build the SQL expression for a coordinate's grid cell index along one axis."""
    return f"floor(({coordinate} + 1) * pow(4, {level} - 1))"


def _cube_indices(level: str = "level") -> list[Column]:
    return [expr(f"{_axis_index_sql(f'at.{axis}', level)} AS {axis}") for axis in AXES]


def _compute_search_bounds(sites: DataFrame) -> DataFrame:
    """Bound each single-city site's search radius (``reach``) by the chord distance to a nearby site."""
    cells = (
        sites.withColumn("level", expr(f"explode(sequence(1, {_LEVELS}))"))
        .groupBy("level", *_cube_indices())
        .agg(
            count("*").alias("sites"),
            F.min(struct("at", "first", "second")).alias("site"),
        )
        .select("level", "sites", "site.*")
        .withColumn("parent", struct(*_cube_indices("level - 1")))
    )
    # A parent cell has at most 64 children, so window partitions stay small.
    sibling_window = Window.partitionBy("level", "parent").orderBy("at")
    return (
        cells.withColumns(
            {
                "before": lag("at").over(sibling_window),
                "after": lead("at").over(sibling_window),
            }
        )
        .withColumn(
            "reach",
            least(chord_distance("at", "before"), chord_distance("at", "after")),
        )
        .filter("sites = 1 AND second IS NULL AND reach IS NOT NULL")
        .selectExpr(
            "first AS city", "at AS origin", f"reach + 1e-{_TIE_DECIMALS + 3} AS reach"
        )
    )


def _find_nearest_sites(sites: DataFrame) -> DataFrame:
    """Find the nearest other site for each single-city site."""
    search_bounds = checkpoint(
        _compute_search_bounds(sites).withColumn(
            "level", expr(f"int(least(floor(1 - log(4, reach)), {_LEVELS}))")
        )
    )
    probes = search_bounds
    for axis in AXES:
        range_sql = f"sequence({_axis_index_sql(f'origin.{axis} - reach')}, {_axis_index_sql(f'origin.{axis} + reach')})"
        probes = probes.withColumn(axis, expr(f"explode({range_sql})"))
    grid_index = (
        sites.withColumn("levels", search_bounds.agg(collect_set("level")).scalar())
        .withColumn("level", explode("levels"))
        .select("level", *_cube_indices(), "at", col("first").alias("neighbour"))
    )
    closest = F.min(
        struct(F.round("distance_km", _TIE_DECIMALS), "neighbour", "distance_km")
    )
    return (
        probes.join(force_shuffle_join(grid_index), ["level", *AXES])
        .filter(
            expr("neighbour <> city") & (chord_distance("origin", "at") <= col("reach"))
        )
        .withColumn("distance_km", great_circle_km("origin", "at"))
        .groupBy("city")
        .agg(closest.alias("closest"))
        .select("city", "closest.neighbour", "closest.distance_km")
    )
