"""Input loading and preparation shared by most plans."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from faregauge.jobs.build import ModelBuild
from faregauge.operators.baselines import route_baselines
from faregauge.operators.scoring import score_deals
from faregauge.operators.staging import clean_fares, get_max_timestamp, stage_snapshots
from faregauge.schemas import MARKET, QUARTILES
from faregauge.sources.landing import LandingZone
from faregauge.storage.scratch import materialize
from faregauge.storage.warehouse import Warehouse


class Inputs:
    """Lazy access to a directory's input tables (``raw``) and their cleaned and scored versions."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.raw = LandingZone(spark, data_dir)

    @cached_property
    def fares(self) -> DataFrame:
        return clean_fares(self.raw.fares())

    @cached_property
    def snapshots(self) -> DataFrame:
        return stage_snapshots(self.raw.snapshots())

    @cached_property
    def baselines(self) -> DataFrame:
        """Baseline columns used for scoring, materialized to give joins accurate size estimates."""
        baselines = route_baselines(self.fares).select(
            *MARKET, *QUARTILES, "sample_size"
        )
        return materialize(baselines, "baselines")

    @cached_property
    def scores(self) -> DataFrame:
        return score_deals(self.snapshots, self.baselines)

    @cached_property
    def now(self) -> Column:
        """Latest poll timestamp, including invalid rows. Deterministic, unlike wall-clock time."""
        return get_max_timestamp(self.raw.snapshots(), "polled_at")

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse.scratch(self.spark)

    def build(self, exact: bool = True) -> ModelBuild:
        return ModelBuild(self.warehouse, self.raw.fares(), self.raw.snapshots(), exact)
