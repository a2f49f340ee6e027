"""Jobs that incrementally update stored tables with new or late-arriving data, avoiding a full recompute."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landgauge.errors import ParameterError, require_positive
from landgauge.execution import run_concurrently, materialize, materialize_pixels
from landgauge.functions.bands import EPOCH_STEP, EPOCHS
from landgauge.functions.seasons import SEASONS, season_columns, utc_date
from landgauge.incremental.directory import Directory
from landgauge.incremental.latest_metrics import LatestMetrics
from landgauge.incremental.temperatures import TemperatureLedger
from landgauge.metrics import COLUMN_OF_METRIC
from landgauge.operators.catalog import is_late
from landgauge.operators.coverage import join_coverage
from landgauge.operators.zones import SHAPE_HASH, invalid_zones
from landgauge.plans.requests import RequestBatch
from landgauge.plans.study import Study
from landgauge.sources.archive import Archive
from landgauge.sources.folders import releases_scratch
from landgauge.sources.store import OutputFolder

_ZONE_METRICS_SCHEMA = (
    "zone_id string, shape bigint, "
    "temperature_c double, tree_coverage_m2 double, urbanized_area_m2 double, urbanization_year int"
)


@releases_scratch
def merge_establishments(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge establishments into the ``directory`` table in chronological batches and return its contents."""
    directory = Directory(OutputFolder(spark, output_dir))
    for batch in _split_into_periods(
        Archive(spark, data_dir).table("establishments"), "updated_at", batches
    ):
        directory.merge(batch)
    return directory.table.read().selectExpr(
        "establishment_id",
        f"{utc_date('updated_at')} AS updated_on",
        "trade_name",
        "activity_code",
        "staff_bracket",
        "lon",
        "lat",
    )


@releases_scratch
def upsert_latest_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the results of new requests into ``latest_metrics`` in chronological batches and return its contents.

    Requests merged by an earlier run are not parsed or computed again.
    """
    archive = Archive(spark, data_dir)
    store = LatestMetrics(OutputFolder(spark, output_dir))
    _, results = RequestBatch(
        archive, store.unmerged(archive.table("metric_requests"))
    ).answer()
    for batch in _split_into_periods(results, "submitted_at", batches):
        store.merge(batch)
    return store.latest.read().drop("submitted_at")


@releases_scratch
def merge_late_scenes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store seasonal zone temperatures from on-time scenes, merge late-arriving scenes and report the revisions.

    The on-time totals are also stored separately, so the report stays correct across any number of deliveries.
    """
    study = Study.open(spark, data_dir)
    scenes = study.imagery.seasonal_scenes(SEASONS)
    aggregator = TemperatureLedger.by_season(
        OutputFolder(spark, output_dir), study.zones, study.archive.thermal_grid
    )
    _, late_observations = run_concurrently(
        spark,
        lambda: aggregator.merge(
            study.imagery.observations(scenes.filter(f"NOT {is_late()}"), ["season_no"])
        ),
        lambda: materialize_pixels(
            study.imagery.observations(scenes.filter(is_late()), ["season_no"])
        ),
    )
    aggregator.catch_up_timely()
    aggregator.merge(late_observations, is_late=True)
    before = aggregator.timely_temperatures.read()
    return (
        join_coverage(
            aggregator.coverage_near(late_observations),
            late_observations,
            in_place=True,
        )
        .groupBy(aggregator.key)
        .agg(expr("count(DISTINCT image_id) AS late_scenes"))
        .join(
            before.selectExpr(*aggregator.key, "temperature_c AS before_c"),
            aggregator.key,
            "left",
        )
        .join(
            aggregator.temperatures.read().selectExpr(
                *aggregator.key, "temperature_c AS after_c"
            ),
            aggregator.key,
        )
        .selectExpr("zone_id", *season_columns(), "late_scenes", "before_c", "after_c")
    )


@releases_scratch
def append_epoch(
    spark: SparkSession,
    data_dir: str,
    *,
    epoch: int = EPOCHS[-1],
    output_dir: str | None = None,
) -> DataFrame:
    """Merge a new epoch into the ``urbanization_years`` table and report each zone's year before and after.

    Zones that are missing from the table (all of them on the first run) or whose geometry changed are backfilled from
    the epochs merged so far. The merge itself reads the new epoch and any skipped ones, and only for zones without a
    year, since a known year is final. Each commit label records the epoch through which the table is complete.
    """
    if epoch not in EPOCHS[1:]:
        raise ParameterError(f"epoch must be one of {EPOCHS[1:]}, not {epoch!r}.")
    study = Study.open(spark, data_dir)
    zones = study.zones.selectExpr("*", f"{SHAPE_HASH} AS shape")
    join_keys = ["zone_id", "shape"]
    table = OutputFolder(spark, output_dir).table(
        "urbanization_years",
        "zone_id string, shape bigint, urbanization_year int",
        keys=["zone_id"],
    )

    def compute_years(
        target_zones: DataFrame, first_epoch: int, last_epoch: int
    ) -> DataFrame:
        epochs = [year for year in EPOCHS if first_epoch <= year <= last_epoch]
        return study.with_urbanization_year(epochs, target_zones).select(
            *join_keys, "urbanization_year"
        )

    watermark = max(
        (int(commit.label.rpartition("-")[2]) for commit in table.commits()),
        default=epoch - EPOCH_STEP,
    )
    missing_zones = zones.join(table.read(), join_keys, "left_anti")
    if not missing_zones.isEmpty():
        table.append(
            compute_years(missing_zones, EPOCHS[0], watermark), f"through-{watermark}"
        )
    candidates = zones.join(
        table.read().filter("urbanization_year IS NULL"), join_keys, "left_semi"
    )
    updates = compute_years(
        candidates, min(watermark + EPOCH_STEP, epoch), epoch
    ).filter("urbanization_year IS NOT NULL")
    table.append(updates, f"through-{max(watermark, epoch)}")
    return (
        table.read()
        .join(zones, "zone_id", "left_semi")
        .selectExpr(
            "zone_id",
            f"if(urbanization_year < {epoch}, urbanization_year, NULL) AS previous_year",
            f"if(urbanization_year <= {epoch}, urbanization_year, NULL) AS urbanization_year",
            f"urbanization_year <=> {epoch} AS changed",
        )
    )


def sync_zone_metrics(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Sync the ``zone_metrics`` table with the current zone layer and report the changes."""
    archive = Archive(spark, data_dir)
    return merge_zone_release(archive.table("zones"), archive, output_dir)


@releases_scratch
def merge_zone_release(
    release: DataFrame, archive: Archive, output_dir: str | None = None
) -> DataFrame:
    """Sync ``zone_metrics`` to one row per valid zone in a release, computing only added and reshaped zones.

    Returns every currently or previously valid zone, with its ``change_type`` and its four metrics before and after.
    Invalid zones are written to ``invalid_zones``. A release with no changes leaves the table untouched.
    """
    study = Study(archive, release.drop("props_json"))
    output = OutputFolder(archive.spark, output_dir)
    output.publish("invalid_zones", invalid_zones(study.inspected))
    table = output.table("zone_metrics", _ZONE_METRICS_SCHEMA)
    metric_cols = list(COLUMN_OF_METRIC.values())
    zones = study.zones.selectExpr("*", f"{SHAPE_HASH} AS shape")
    join_keys = ["zone_id", "shape"]
    after = before = table.read()
    changed = materialize(
        zones.join(before, join_keys, "left_anti").select(
            *join_keys, "location_id", "crs", "polygons"
        )
    )
    if not (changed.isEmpty() and before.join(zones, "zone_id", "left_anti").isEmpty()):
        new_metrics = (
            Study(archive, changed).indicators().select(*join_keys, *metric_cols)
        )
        after = table.replace(
            before.join(zones, join_keys, "left_semi").unionByName(new_metrics)
        )
    previous = before.toDF(
        "zone_id", *(f"previous_{name}" for name in before.columns[1:])
    )
    change_type = """CASE
        WHEN previous_shape IS NULL THEN 'added'
        WHEN shape IS NULL THEN 'removed'
        WHEN shape != previous_shape THEN 'reshaped'
        ELSE 'unchanged'
    END"""
    return previous.join(after, "zone_id", "full").selectExpr(
        "zone_id",
        f"{change_type} AS change_type",
        *(f"previous_{name}" for name in metric_cols),
        *metric_cols,
    )


def _split_into_periods(
    rows: DataFrame, timestamp_col: str, count: int
) -> Iterator[DataFrame]:
    """Split the rows into ``count`` consecutive time ranges of equal length."""
    require_positive(batches=count)
    micros = f"unix_micros({timestamp_col})"
    min_micros, max_micros = rows.selectExpr(f"min({micros})", f"max({micros})").first()
    if min_micros is None:
        return
    step = (max_micros - min_micros) // count + 1
    for start in range(min_micros, max_micros + 1, step):
        yield rows.filter(
            f"{timestamp_col} BETWEEN timestamp_micros({start}) AND timestamp_micros({start + step - 1})"
        )
