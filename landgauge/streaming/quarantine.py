"""Quarantine for pixels that arrive before their image has a usable catalog entry."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from landgauge.execution import materialize, hint_sort_merge_join
from landgauge.operators.catalog import find_orphan_pixels
from landgauge.sources.archive import Archive
from landgauge.sources.schemas import SCHEMAS
from landgauge.sources.store import OutputFolder


def with_quarantine(
    archive: Archive,
    output: OutputFolder,
    table_name: str,
    merge: Callable[[DataFrame], None],
) -> Callable[[DataFrame], None]:
    """Wrap an idempotent merge so that pixels of uncatalogued images are quarantined instead of dropped.

    They are stored in ``uncatalogued_<table_name>`` with a ``reason`` and reprocessed with the first batch after
    their image is catalogued. They are removed from quarantine only after that batch is merged.
    """
    quarantine_table = output.table(
        f"uncatalogued_{table_name}", f"{SCHEMAS[table_name]}, reason string"
    )

    def merge_or_quarantine(batch: DataFrame) -> None:
        catalogued_ids = materialize(archive.catalogued().select("image_id"))
        quarantined = quarantine_table.read()
        new_orphans = materialize(
            find_orphan_pixels(batch, catalogued_ids)
            .distinct()
            .join(
                hint_sort_merge_join(quarantined), ["image_id", "px", "py"], "left_anti"
            )
            .join(
                archive.unusable_images().select("image_id", "reason"),
                "image_id",
                "left",
            )
            .fillna({"reason": "unknown_image"})
        )
        released = quarantined.join(catalogued_ids, "image_id", "left_semi").drop(
            "reason"
        )
        if not released.isEmpty():
            merge(batch.unionByName(released))
            quarantine_table.replace(
                quarantined.join(catalogued_ids, "image_id", "left_anti").unionByName(
                    new_orphans
                )
            )
            return
        merge(batch)
        if not new_orphans.isEmpty():
            quarantine_table.append(new_orphans)
            quarantine_table.compact()

    return merge_or_quarantine
