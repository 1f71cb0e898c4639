"""End-to-end workflow from raw CSV exports to the dashboard tables."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.models.experiments import Fit
from cardlens.plans import training
from cardlens.plans.charts import publish_charts
from cardlens.plans.csv_load import BulkLoader
from cardlens.plans.dashboard import refresh_dashboard
from cardlens.plans.profile_report import publish_profile
from cardlens.plans.reports import OVERVIEW
from cardlens.session import run_concurrently
from cardlens.sources.folders import Folder, VersionedOutput
from cardlens.sources.payments_table import PaymentsTable

log = logging.getLogger(__name__)

# Stages within a group are independent and run concurrently.
_STAGES_AFTER_LOAD = (("models", "profile", "charts"), ("dashboard",))


class Workflow:
    """Run the load, profile, chart, training and dashboard stages under one output folder.

    Results are keyed by run date and payments table version, so a restart skips completed
    stages, while new exports or a new run date produce new results.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        run_date: date,
        output: str,
        candidates: Sequence[Fit] = training.CANDIDATES,
    ):
        self.spark = spark
        self.run_date = run_date
        self.output = output
        self.candidates = candidates
        self.table = PaymentsTable(spark, f"{output}/payments")
        self.load = BulkLoader(Folder(spark, landing), self.table)

    def results(self, stage: str) -> VersionedOutput:
        """Return a stage's output location for the run date and current table version."""
        version_count = len(self.table.versions.numbers())
        return VersionedOutput(
            self.spark,
            f"{self.output}/results/{self.run_date}-{version_count:04d}/{stage}",
        )

    def run(self) -> None:
        """Load new exports and run any stages that have not completed."""
        self.load.run()
        for stages in _STAGES_AFTER_LOAD:
            pending_stages = [
                stage for stage in stages if not self.results(stage).numbers()
            ]
            log.info("of the stages %s, still to do: %s", stages, pending_stages)
            run_concurrently(self.spark, self._run_stage, pending_stages)

    def _run_stage(self, stage: str) -> None:
        payments = self.table.read()
        output = self.results(stage)
        models = self.results("models")
        match stage:
            case "profile":
                publish_profile(payments, self.run_date, output)
            case "charts":
                publish_charts(payments, output)
            case "models":
                training.train_and_compare(
                    payments, self.run_date, output, self.candidates
                )
            case "dashboard":
                scores = models.latest().read(training.SCORES_TABLE)
                refresh_dashboard(payments, scores, self.run_date, output, models)

    def summary(self) -> DataFrame:
        """Return one row with the load counts and selected model from the stored results."""
        models = self.results("models").latest()
        file_counts = self.load.settled().agg(
            F.count_if(F.col("status") == "loaded").alias("loaded_files"),
            F.count_if(F.col("status") == "refused").alias("refused_files"),
        )
        overview = self.results("dashboard").latest().read(OVERVIEW)
        selected_model = models.read(training.COMPARISON_TABLE).filter("selected")
        single_row_dfs = {
            "payments": overview.select("total", "fraud_count"),
            "rows": models.read(training.ROW_COUNTS_TABLE).select(
                "model_rows", "n_test"
            ),
            "winner": selected_model.select(
                F.col("model").alias("selected_model"), "f1", "roc_auc"
            ),
        }
        subqueries = {
            name: df.select(F.struct("*")).scalar()
            for name, df in single_row_dfs.items()
        }
        return file_counts.withColumns(subqueries).select(
            *file_counts.columns, *(f"{name}.*" for name in subqueries)
        )
