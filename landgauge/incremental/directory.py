"""A business directory that holds the latest version of every establishment."""

from __future__ import annotations

from pyspark.sql import DataFrame

from landgauge.operators.amenities import get_latest_establishments
from landgauge.sources.schemas import SCHEMAS
from landgauge.sources.store import OutputFolder


class Directory:
    """The persisted directory table. Its contents don't depend on how versions are batched or ordered."""

    def __init__(self, output: OutputFolder):
        self.table = output.table(
            "directory", SCHEMAS["establishments"], keys=["establishment_id"]
        )

    def merge(self, versions: DataFrame) -> None:
        """Upsert versions newer than the stored ones. Entire rows are replaced, so nulls overwrite older values."""
        nearby = self.table.read_near(versions, self.table.keys)
        existing = nearby.selectExpr("establishment_id", "updated_at AS stored_at")
        joined = get_latest_establishments(versions).join(
            existing, "establishment_id", "left"
        )
        self.table.append(
            joined.filter("stored_at IS NULL OR updated_at > stored_at").drop(
                "stored_at"
            )
        )
        self.table.compact()
