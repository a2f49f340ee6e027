"""Amenity categories and their application to business directory, park and census data."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landgauge.functions.expressions import double, is_finite, literal, lookup

# Assumed worker count for each staff-size bracket in the business directory.
WORKERS_BY_BRACKET = {
    "0 a 5 personas": 3,
    "6 a 10 personas": 8,
    "11 a 30 personas": 20,
    "31 a 50 personas": 40,
    "51 a 100 personas": 75,
    "101 a 250 personas": 175,
    "251 y más personas": 500,
}

WALKING_KPH = 5


class Category(NamedTuple):
    """An amenity category. ``served`` is people served daily per worker or, for parks, per square metre."""

    name: str
    code_prefixes: tuple[str, ...]
    served: float
    census_groups: tuple[str, ...]
    radius_m: float
    importance: float


PARK_CATEGORY = "recreativo_parque"

# Health, recreation and education categories. The importance weights sum to 1.15 and aren't normalised.
CATEGORIES = (
    Category("salud_hospital", ("622",), 20.0, ("pobtot",), 5000.0, 0.1),
    Category("salud_consultorio", ("621",), 16.0, ("pobtot",), 2000.0, 0.05),
    Category("salud_farmacia", ("46411",), 120.0, ("pobtot",), 1000.0, 0.05),
    Category(PARK_CATEGORY, (), 1 / 15, ("pobtot",), 3000.0, 0.05),
    Category(
        "recreativo_club",
        ("71391", "71394"),
        50.0,
        ("p_12a14", "pob15_64"),
        2000.0,
        0.05,
    ),
    Category("recreativo_cine", ("51213",), 25.0, ("pobtot",), 5000.0, 0.03),
    Category(
        "recreativo_otro",
        ("71399", "712", "713"),
        200 / 7,
        ("p_12a14", "pob15_64"),
        3000.0,
        0.02,
    ),
    Category("educacion_guarderia", ("6244",), 8.0, ("p_0a2", "p_3a5"), 3000.0, 0.05),
    Category("educacion_preescolar", ("61111",), 20.0, ("p_3a5",), 3000.0, 0.15),
    Category("educacion_primaria", ("61112",), 30.0, ("p_6a11",), 3000.0, 0.15),
    Category(
        "educacion_secundaria", ("61113", "61114"), 30.0, ("p_12a14",), 3000.0, 0.15
    ),
    Category(
        "educacion_media_superior", ("61115", "61116"), 30.0, ("p_15a17",), 3000.0, 0.15
    ),
    Category("educacion_superior", ("6112", "6113"), 40.0, ("p_18a24",), 3000.0, 0.15),
)
MAX_RADIUS_M = max(category.radius_m for category in CATEGORIES)


def category_field(field: str) -> str:
    """Build a SQL expression that looks up a numeric ``Category`` field by the ``category`` column."""
    return lookup(
        "category", {category.name: getattr(category, field) for category in CATEGORIES}
    )


def explode_categories() -> str:
    """Build a SQL generator expression that emits one row per ``category``."""
    return f"explode(array({', '.join(literal(category.name) for category in CATEGORIES)})) AS category"


def estimate_workers(bracket_col: str = "staff_bracket") -> str:
    """Build a SQL expression that maps a staff-size bracket to a worker count, or null without an exact match."""
    return lookup(bracket_col, WORKERS_BY_BRACKET)


def demand(category: Category) -> str:
    """Build a SQL expression for the category's target population in a census row; null if a group is suppressed."""
    return f"({' + '.join(category.census_groups)})"


def walk_minutes(distance_m: str) -> str:
    """Build a SQL expression that converts a distance in metres to a walking time in minutes."""
    return f"({distance_m} * 60D / {double(WALKING_KPH * 1000)})"


def get_latest_establishments(versions: DataFrame) -> DataFrame:
    """Return the latest version of each establishment. Spark prunes older versions before the shuffle."""
    version_rank = expr(
        "row_number() OVER (PARTITION BY establishment_id ORDER BY updated_at DESC)"
    )
    return versions.withColumn("age", version_rank).filter("age = 1").drop("age")


def classify(establishments: DataFrame, parks: DataFrame) -> DataFrame:
    """Return one row per ``category`` and ``amenity_id``, with ``activity_code``, ``capacity``, ``lon`` and ``lat``.

    An establishment is assigned at full capacity to every category with a prefix that matches its activity code.
    """
    category_exprs = ", ".join(
        f"if(activity_code LIKE ANY ({', '.join(literal(f'{prefix}%') for prefix in category.code_prefixes)}), "
        f"{literal(category.name)}, NULL)"
        for category in CATEGORIES
        if category.code_prefixes
    )
    business_amenities = establishments.selectExpr(
        f"explode(array({category_exprs})) AS category",
        "establishment_id AS amenity_id",
        "activity_code",
        f"double({estimate_workers()}) AS size",
        "lon",
        "lat",
    ).filter("category IS NOT NULL")
    park_amenities = parks.selectExpr(
        literal(PARK_CATEGORY),
        "park_id",
        "NULL",
        f"if(area_m2 >= 0D AND {is_finite('area_m2')}, area_m2, NULL)",
        "lon",
        "lat",
    )
    return business_amenities.union(park_amenities).selectExpr(
        "category",
        "amenity_id",
        "activity_code",
        f"size * {category_field('served')} AS capacity",
        "lon",
        "lat",
    )
