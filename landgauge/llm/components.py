"""Group duplicates by running distributed connected components on the edges between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from landgauge.execution import join_back, materialize
from landgauge.sources.folders import releases_scratch


@releases_scratch
def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` and its component's ``root``, given an edge list with bigint columns ``a`` and ``b``.

    Each iteration contracts every node into the lowest-hash node among itself and its neighbours, until no edges remain
    (Bögeholz, Brand and Todor, *In-database connected component analysis*, ICDE 2020). The graph shrinks by a constant
    factor per iteration, regardless of its shape. All aggregates support partial aggregation and all joins can be
    split, so no single task needs all edges of a high-degree node. Self-loops, edges with a null endpoint and duplicate
    edges are ignored.
    """
    mappings: list[DataFrame] = []
    links = _deduplicate_edges(links)
    while links.count():
        # Use each hash seed for two consecutive iterations, which is enough to fully contract a star graph.
        mappings.append(
            materialize(_find_min_hash_neighbours(links, seed=len(mappings) // 2))
        )
        links = _deduplicate_edges(
            _remap_nodes(_remap_nodes(links, "a", mappings[-1]), "b", mappings[-1])
        )
    if not mappings:
        return links.toDF("node", "root")
    roots = mappings.pop()
    while mappings:
        roots = materialize(_remap_nodes(mappings.pop(), "target", roots))
    return roots.toDF("node", "root")


def with_connected_components(
    df: DataFrame, representatives: DataFrame, links: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id``, ``kept`` and any extra columns of ``representatives`` to ``df``, joining on ``digest``.

    ``representatives`` has one row per digest, with the ``first_id`` of its duplicates and the ``node`` that identifies
    them in ``links``. Each row with a null digest forms its own component.
    """
    roots = connected_components(links)
    component_ids = (
        roots.join(representatives, "node")
        .groupBy("root")
        .agg(F.min("first_id").alias("component"))
    )
    labelled = representatives.join(
        join_back(roots, component_ids, ["root"]), "node", "left"
    )
    return (
        join_back(df.filter("digest IS NOT NULL"), labelled, ["digest"])
        .unionByName(df.filter("digest IS NULL"), allowMissingColumns=True)
        .withColumn("component_id", coalesce("component", "first_id", id_column))
        .withColumn("kept", col(id_column).eqNullSafe(col("component_id")))
    )


def _find_min_hash_neighbours(links: DataFrame, seed: int) -> DataFrame:
    return (
        links.selectExpr(
            "explode(array(a, b)) AS node",
            f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS low",
        )
        .groupBy("node")
        .agg(expr(f"min_by(low, xxhash64({seed}, low)) AS target"))
    )


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    return materialize(
        links.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = join_back(df, mapping.toDF(column, "moved_to"), [column], "left")
    return joined.withColumn(column, coalesce("moved_to", column)).select(*df.columns)
