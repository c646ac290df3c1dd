"""Catalog of the tables that reports read, backed by a single data directory."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from popstrata import star
from popstrata.operators.dedup import deduplicate_keep_first
from popstrata.session import stored
from popstrata.sources.extracts import read_dataset, read_source
from popstrata.sources.lake import Lake, typed_name
from popstrata.sources.responses import (
    read_landed_responses,
    latest_stats,
    usable_readings,
)


class TableCatalog:
    """Silver and Gold tables for the source extracts in ``data_dir``.

    Tables are derived on the fly as part of the calling query's plan. If the session has a lake configured (see
    `Lake.configured`), its materialized tables are read instead, which is how scheduled reports run.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._lake = Lake.configured(spark)

    def _table(
        self, layer: str, name: str, derive: Callable[[], DataFrame]
    ) -> DataFrame:
        return (
            self._lake.read_table(self._spark, layer, name) if self._lake else derive()
        )

    def bronze(self, dataset: str) -> DataFrame:
        """Return all records of a dataset, with missing values normalized to null."""
        return read_dataset(self._spark, self._data_dir, dataset)

    def silver(self, dataset: str) -> DataFrame:
        """Return the deduplicated records of a dataset."""
        return self._table(
            "silver",
            typed_name(dataset),
            lambda: deduplicate_keep_first(self.bronze(dataset)),
        )

    @cached_property
    def responses(self) -> DataFrame:
        """Statistics API responses from the extract, or those landed in the lake if there is no data directory."""
        if self._lake and not self._data_dir:
            return read_landed_responses(self._spark, self._lake)
        return read_source(self._spark, self._data_dir, "stats_responses")

    @cached_property
    def readings(self) -> DataFrame:
        """Valid responses with their parsed counts."""
        return usable_readings(self.responses)

    @cached_property
    def groups(self) -> DataFrame:
        """The group dimension, for callers that don't need surrogate keys."""
        return self._table("gold", star.GROUPS, self.derive_groups)

    @cached_property
    def numbered_groups(self) -> DataFrame:
        """The group dimension with surrogate keys."""
        return self._table(
            "gold", star.GROUPS, partial(self.derive_groups, numbered=True)
        )

    @cached_property
    def videos(self) -> DataFrame:
        """The video dimension, for callers that don't need surrogate keys."""
        return self._table("gold", star.VIDEOS, self.derive_videos)

    @cached_property
    def numbered_videos(self) -> DataFrame:
        """The video dimension with surrogate keys."""
        return self._table(
            "gold", star.VIDEOS, partial(self.derive_videos, numbered=True)
        )

    @cached_property
    def numbered_silver_videos(self) -> DataFrame:
        """The Silver videos with the same surrogate keys as the video dimension."""
        videos = self.silver("music_videos")
        # Key assignment scans its input twice, so materialize it to avoid deduplicating twice.
        return star.with_video_id(videos if self._lake else stored(videos))

    def derive_groups(self, numbered: bool = False) -> DataFrame:
        """Compute the group dimension from Silver, ignoring any stored version."""
        silver = (
            star.union_group_datasets(self.silver)
            if self._lake
            else deduplicate_keep_first(star.union_group_datasets(self.bronze))
        )
        groups = star.prepare_group_dimension(silver)
        return star.with_group_id(groups) if numbered else groups

    def derive_videos(self, numbered: bool = False) -> DataFrame:
        """Compute the video dimension from Silver and the API responses, ignoring any stored version."""
        videos = (
            self.numbered_silver_videos if numbered else self.silver("music_videos")
        )
        return star.prepare_video_dimension(
            star.join_video_stats(videos, latest_stats(self.responses))
        )
