"""Zone adjacency. Zones with the same location and CRS are adjacent if they share an identical vertex."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, monotonically_increasing_id

from landgauge.execution import join_back, materialize, hint_sort_merge_join
from landgauge.functions.geometry import vertices
from landgauge.operators.components import connected_components

# A vertex shared by more zones than this is a hub. Its zones are never expanded into pairs.
MAX_PAIRED_ZONES = 16
_VERTEX_KEYS = ["location_id", "crs", "x", "y"]


def aggregate_neighbours(
    zones: DataFrame, value_col: str, max_paired_zones: int = MAX_PAIRED_ZONES
) -> DataFrame:
    """Return ``zone_key``, ``neighbour_count`` and the ``neighbour_sum`` of ``value_col`` for zones with neighbours.

    Each neighbour counts once, however many vertices it shares. Low-degree vertices are expanded into zone pairs.
    At hubs, caused by duplicate geometries or radial slices, zones with the same set of hubs are pre-aggregated.
    """
    zone_vertices = materialize(_explode_vertices(zones, value_col))
    hubs = (
        zone_vertices.groupBy(*_VERTEX_KEYS)
        .count()
        .filter(f"count > {max_paired_zones}")
        .drop("count")
    )
    if hubs.isEmpty():
        return _sum_neighbour_totals(_aggregate_by_pairs(zone_vertices, value_col))

    hubs = materialize(hubs.withColumn("hub", monotonically_increasing_id()))
    hub_zones = materialize(
        zone_vertices.join(hubs, _VERTEX_KEYS)
        .groupBy("zone_key", value_col)
        .agg(expr("sort_array(collect_set(hub)) AS hubs"))
    )
    non_hub_pairs = (
        _aggregate_by_pairs(
            zone_vertices.join(hubs, _VERTEX_KEYS, "left_anti"), value_col
        )
        .join(hub_zones.select("zone_key", "hubs"), "zone_key", "left")
        .join(
            hub_zones.selectExpr("zone_key AS other_key", "hubs AS other_hubs"),
            "other_key",
            "left",
        )
        .filter("arrays_overlap(hubs, other_hubs) IS NOT TRUE")
    )
    columns = ["zone_key", "neighbours", "total"]
    return _sum_neighbour_totals(
        non_hub_pairs.select(columns).union(
            _aggregate_via_hubs(hub_zones, value_col).select(columns)
        )
    )


def with_regions(zones: DataFrame) -> DataFrame:
    """Add ``region_key``, which identifies each zone's connected component in the adjacency graph."""
    zone_vertices = _explode_vertices(zones)
    min_zone_keys = zone_vertices.groupBy(*_VERTEX_KEYS).agg(
        expr("min(zone_key) AS first_key")
    )
    links = join_back(zone_vertices, min_zone_keys, _VERTEX_KEYS).selectExpr(
        "array(zone_key) AS a", "array(first_key) AS b"
    )
    regions = connected_components(links).selectExpr(
        "node[0] AS zone_key", "component[0] AS region_key"
    )
    return zones.join(regions, "zone_key", "left").withColumn(
        "region_key", coalesce("region_key", "zone_key")
    )


def _explode_vertices(zones: DataFrame, *extra_cols: str) -> DataFrame:
    vertices_expr = f"inline({vertices('polygons')})"
    return zones.selectExpr(
        "zone_key", "location_id", "crs", *extra_cols, vertices_expr
    ).distinct()


def _aggregate_by_pairs(zone_vertices: DataFrame, value_col: str) -> DataFrame:
    return (
        zone_vertices.groupBy(*_VERTEX_KEYS)
        .agg(
            expr(
                f"collect_list(struct(zone_key AS other_key, {value_col} AS total)) AS meeting"
            )
        )
        .selectExpr("meeting", "explode(meeting.other_key) AS zone_key")
        .selectExpr("zone_key", "1L AS neighbours", "inline(meeting)")
        .filter("zone_key != other_key")
        .distinct()
    )


def _aggregate_via_hubs(hub_zones: DataFrame, value_col: str) -> DataFrame:
    zone_groups = (
        hub_zones.groupBy("hubs")
        .agg(
            expr("min(zone_key) AS crowd"),
            expr("count(*) AS neighbours"),
            expr(f"sum({value_col}) AS total"),
        )
        .transform(materialize)
    )
    group_hubs = zone_groups.selectExpr(
        "crowd", "neighbours", "total", "explode(hubs) AS hub"
    )
    neighbour_totals = (
        hint_sort_merge_join(group_hubs.select("crowd", "hub"))
        .join(group_hubs.withColumnRenamed("crowd", "other_crowd"), "hub")
        .dropDuplicates(["crowd", "other_crowd"])
        .groupBy("crowd")
        .agg(expr("sum(neighbours) AS neighbours"), expr("sum(total) AS total"))
    )
    zones_with_group = hub_zones.join(zone_groups.select("hubs", "crowd"), "hubs")
    exclude_self_exprs = [
        "neighbours - 1 AS neighbours",
        f"total - {value_col} AS total",
    ]
    return join_back(zones_with_group, neighbour_totals, ["crowd"]).selectExpr(
        "zone_key", *exclude_self_exprs
    )


def _sum_neighbour_totals(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy("zone_key").agg(
        expr("sum(neighbours) AS neighbour_count"), expr("sum(total) AS neighbour_sum")
    )
