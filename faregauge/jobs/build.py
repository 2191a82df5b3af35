"""Build the warehouse models: two staging views, the baseline table and the score table."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.functions.money import DEAL_THRESHOLD
from faregauge.functions.utc import DAY, day_start
from faregauge.jobs.incremental import reset_merge_checkpoint
from faregauge.jobs.lookups import read_baselines, read_scores
from faregauge.operators.baselines import route_baselines
from faregauge.operators.data_tests import summarise_column_tests, failing_rows
from faregauge.operators.scoring import score_deals
from faregauge.operators.staging import clean_fares, stage_snapshots
from faregauge.storage import layout
from faregauge.storage.warehouse import Warehouse

# Listed in build order.
MODELS = ("staged_fares", "staged_snapshots", "route_baselines", "deal_scores")


@dataclass
class ModelBuild:
    """Builds a warehouse's models from two raw tables, which may be external to it."""

    warehouse: Warehouse
    raw_fares: DataFrame
    raw_snapshots: DataFrame
    exact: bool = True
    threshold: Decimal = DEAL_THRESHOLD

    @classmethod
    def from_raw_layer(
        cls,
        warehouse: Warehouse,
        exact: bool = True,
        threshold: Decimal = DEAL_THRESHOLD,
    ) -> "ModelBuild":
        """Create a build that reads from the warehouse's own raw tables."""
        fares = warehouse.table(layout.FARES)
        snapshots = warehouse.table(layout.SNAPSHOTS)
        return cls(warehouse, fares.scan(), snapshots.scan(), exact, threshold)

    def run(self, model: str | None = None) -> DataFrame:
        """Build all models, or one from its stored dependencies, and return the last one built."""
        builders = {
            "staged_fares": lambda: self.fares_view,
            "staged_snapshots": lambda: self.snapshots_view,
            "route_baselines": self.rebuild_baselines,
            "deal_scores": self.rebuild_scores,
        }
        if model not in (None, *MODELS):
            raise ValueError(f"There is no model {model!r}; choose from {MODELS}")
        built_models = [builders[name]() for name in MODELS if model in (None, name)]
        return built_models[-1]

    @cached_property
    def fares_view(self) -> DataFrame:
        """The staged fares, registered as the SQL view ``<warehouse>_staged_fares``."""
        return self.warehouse.create_view(layout.FARES_VIEW, self.raw_fares)

    @cached_property
    def snapshots_view(self) -> DataFrame:
        """The staged snapshots, registered as the SQL view ``<warehouse>_staged_snapshots``."""
        return self.warehouse.create_view(layout.SNAPSHOTS_VIEW, self.raw_snapshots)

    def rebuild_baselines(self) -> DataFrame:
        """Rebuild the baselines. They need no fare ids, so skip the staging view and its sort."""
        table = self.warehouse.table(layout.BASELINES)
        table.replace(route_baselines(clean_fares(self.raw_fares), self.exact))
        return table.read()

    def rebuild_scores(self) -> DataFrame:
        """Overwrite the score table, scoring against the stored baselines.

        Previously merged deliveries are reapplied by the next merge.
        """
        reset_merge_checkpoint(self.warehouse)
        self.warehouse.table(layout.SCORES).replace(self._score(self.snapshots_view))
        return read_scores(self.warehouse)

    def rebuild_score_day(self, day: date) -> int:
        """Rescore one UTC poll date, leaving the files in all other partitions untouched."""
        reset_merge_checkpoint(self.warehouse)
        scores = self._score(self.polls_of(day))
        return self.warehouse.table(layout.SCORES).replace_partitions(scores, [day])

    def polls_of(self, day: date) -> DataFrame:
        """Return staged snapshots for a UTC day, with partition pruning on a stored raw table."""
        polled_at = F.col("polled_at")
        raw_df = self.raw_snapshots
        if "poll_date" in raw_df.columns:
            raw_df = raw_df.filter(F.col("poll_date") == day)
        start = day_start(day)
        return stage_snapshots(
            raw_df.filter((polled_at >= start) & (polled_at < start + DAY))
        )

    def models(self) -> dict[str, DataFrame]:
        """Return the current contents of every model, keyed by name."""
        return {
            "staged_fares": self.fares_view,
            "staged_snapshots": self.snapshots_view,
            "route_baselines": read_baselines(self.warehouse),
            "deal_scores": read_scores(self.warehouse),
        }

    def test(self, batch_id: str | None = None) -> DataFrame:
        """Run all model tests, persist the failing rows and results, and return the results."""
        failures_table = self.warehouse.table(layout.TEST_FAILURES)
        results_table = self.warehouse.table(layout.TEST_RESULTS)
        # Use the raw row count, since counting the view's ids would regenerate every fare id.
        row_counts = {"staged_fares": self.raw_fares.count()}
        failures_table.replace(failing_rows(self.models(), sizes=row_counts))
        batch_id = batch_id or results_table.next_batch()
        results_table.write_batch(
            summarise_column_tests(failures_table.read()), batch_id
        )
        return results_table.read_batch(batch_id)

    def _score(self, snapshots: DataFrame) -> DataFrame:
        scores = score_deals(snapshots, read_baselines(self.warehouse), self.threshold)
        return scores.withColumn("delivery_id", F.lit(None))
