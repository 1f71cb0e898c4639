"""Card-fraud analytics on Apache Spark: one command per job."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cardlens import schema
from cardlens.assistant import answers
from cardlens.assistant.client import ChatEndpoint, RetryingClient
from cardlens.assistant.generation import ModelResponder
from cardlens.assistant.sandbox import Sandbox
from cardlens.models.drift import feature_drift
from cardlens.models.scorer import Scorer
from cardlens.operators import findings, rates, validation
from cardlens.plans import training
from cardlens.plans.charts import unpivot_charts, publish_charts
from cardlens.plans.csv_load import BulkLoader
from cardlens.plans.dashboard import unpivot_panels, refresh_dashboard
from cardlens.plans.end_to_end import Workflow
from cardlens.plans.feed_merge import MERGE_COUNTS_TABLE, upsert_feed
from cardlens.plans.profile_report import unpivot_profile_reports, publish_profile
from cardlens.plans.promotion import retrain_and_promote
from cardlens.plans.rate_refresh import MonthlyRates
from cardlens.plans.scoring import score_deliveries
from cardlens.session import build_session, create_small_df
from cardlens.sources.database import Database
from cardlens.sources.folders import Folder, VersionedOutput
from cardlens.sources.payments_table import PaymentsTable, read_payments
from cardlens.streaming.ingest import CsvIngest
from cardlens.streaming.job import StreamJob
from cardlens.streaming.rates import CategoryRates, HourlyWindows
from cardlens.streaming.scoring import FraudScoring
from cardlens.streaming.spikes import SpikeAlerts

type Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_STREAMS = {
    "csv-ingest": CsvIngest,
    "category-rates": CategoryRates,
    "hourly-windows": HourlyWindows,
    "spike-alerts": SpikeAlerts,
}

# An option without a default is required by the commands that take it.
_OPTIONS = {
    "landing": {"help": "folder of raw CSV exports"},
    "table": {"help": "folder of the stored payments table"},
    "payments": {
        "help": "the stored payments table, or plain Parquet with its columns"
    },
    "feed": {"help": "Parquet with deliveries of new and corrected payments"},
    "output": {"help": "folder in which results are published"},
    "run-date": {
        "help": "day on which ages are taken (default: today)",
        "type": date.fromisoformat,
        "default": date.today(),
    },
    "training": {"help": "output folder of the train command"},
    "partitions": {
        "help": "training partitions; fix them for equal models on any cluster (default: by cores)",
        "type": int,
        "default": None,
    },
    "trained-on": {
        "help": "version of the table that the forest in use learnt from",
        "type": int,
    },
    "cutoff": {
        "help": "payments from this time on are held out",
        "type": datetime.fromisoformat,
    },
    "model": {"choices": ["logistic", "forest", "boosted"], "default": "forest"},
    "scores": {
        "help": "Parquet score log (default: the training run's scores)",
        "default": None,
    },
    "url": {"help": "JDBC address of the database"},
    "user": {"help": "database user", "default": None},
    "source": {"help": "database table, or a query in parentheses"},
    "split-on": {
        "help": "integer column by which the read is divided",
        "default": "idx",
    },
    "split-where": {
        "help": "conditions by which the read is divided instead, if that column is skewed",
        "nargs": "+",
        "default": None,
    },
    "secret-variable": {
        "help": "environment variable with the password or key",
        "default": None,
    },
    "statement": {"help": "one SELECT over the table transactions"},
    "question": {"help": "a question about the payments"},
    "questions": {"help": "Parquet with question_id and question"},
    "examples": {"help": "Parquet with example_id, question and sql_text"},
    "endpoint": {"help": "HTTP address of a chat-completions service"},
    "language-model": {"help": "name of the model at that service"},
    "tasks": {
        "help": "calling tasks (default: one per core)",
        "type": int,
        "default": None,
    },
    "calls-per-task": {
        "help": "calls that each task has under way",
        "type": int,
        "default": 4,
    },
    "job": {"choices": list(_STREAMS)},
    "inbox": {"help": "folder in which the stream's Parquet files arrive"},
    "every": {
        "help": "interval such as '1 minute' (default: stop when done)",
        "default": None,
    },
    "show": {"help": "result rows to print", "type": int, "default": 50},
}


def _load(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Load each new CSV export into the payments table atomically."""
    loader = BulkLoader(Folder(spark, given.landing), PaymentsTable(spark, given.table))
    loader.run()
    return loader.audit().orderBy("status", "file_name", ascending=[False, True])


def _import_database(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Append payments from a JDBC source to the payments table."""
    properties = {"user": given.user} if given.user else {}
    if given.secret_variable:
        properties["password"] = os.environ[given.secret_variable]
    database = Database(spark, given.url, properties)
    source_df = database.extract(given.source, given.split_where or given.split_on)
    table = PaymentsTable(spark, given.table)
    table.append(validation.cast_to_payment_schema(source_df))
    return rates.overview(table.read())


def _merge(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Upsert new and corrected payments into the payments table."""
    feed = spark.read.parquet(given.feed)
    table = PaymentsTable(spark, given.table)
    return upsert_feed(feed, table).read(MERGE_COUNTS_TABLE)


def _compact(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Compact merged corrections into the payments table to speed up reads."""
    table = PaymentsTable(spark, given.table)
    table.compact()
    return rates.overview(table.read())


def _monthly_rates(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Update monthly fraud rates from the feed, bootstrapping from payments on the first run."""
    monthly_rates = MonthlyRates(spark, given.output)
    if not monthly_rates.versions.numbers():
        monthly_rates.start_from(read_payments(spark, given.payments))
    monthly_rates.apply(spark.read.parquet(given.feed))
    return monthly_rates.read().orderBy("month", "category", ascending=[False, True])


def _profile(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Publish the exploratory fraud reports."""
    payments = read_payments(spark, given.payments)
    output = VersionedOutput(spark, given.output)
    return unpivot_profile_reports(publish_profile(payments, given.run_date, output))


def _findings(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Test six factors for a statistically significant association with fraud."""
    return findings.evaluate_fraud_factors(
        read_payments(spark, given.payments), given.run_date
    )


def _charts(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Publish the chart datasets."""
    payments = read_payments(spark, given.payments)
    output = VersionedOutput(spark, given.output)
    return unpivot_charts(publish_charts(payments, output))


def _train(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Train, compare and save the three classifiers."""
    payments = read_payments(spark, given.payments)
    output = VersionedOutput(spark, given.output)
    run = training.train_and_compare(
        payments, given.run_date, output, partitions=given.partitions
    )
    return run.read(training.COMPARISON_TABLE)


def _drift(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Measure feature drift between the stored payments and the feed."""
    baseline = read_payments(spark, given.payments)
    feed = spark.read.parquet(given.feed)
    return feature_drift(baseline, feed, given.run_date).orderBy(
        "ks_distance", ascending=False
    )


def _retrain(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Upsert the feed, retrain the random forest, and promote it if it beats the current model."""
    feed = spark.read.parquet(given.feed)
    table = PaymentsTable(spark, given.table)
    settings = given.trained_on, given.cutoff, given.run_date, given.partitions
    decision = retrain_and_promote(
        feed, table, VersionedOutput(spark, given.training), *settings
    )
    return decision.read(training.COMPARISON_TABLE)


def _load_scorer(spark: SparkSession, given: argparse.Namespace) -> Scorer:
    return Scorer.load(VersionedOutput(spark, given.training).latest(), given.model)


def _score(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Score the payments in the feed with a saved classifier."""
    feed = spark.read.parquet(given.feed)
    output = VersionedOutput(spark, given.output)
    scores = score_deliveries(feed, _load_scorer(spark, given), output)
    return scores.orderBy("fraud_probability", ascending=False)


def _dashboard(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Publish the dashboard tables."""
    payments = read_payments(spark, given.payments)
    output = VersionedOutput(spark, given.output)
    models = VersionedOutput(spark, given.training)
    if given.scores:
        scores = spark.read.parquet(given.scores)
    else:
        scores = models.latest().read(training.SCORES_TABLE)
    return unpivot_panels(
        refresh_dashboard(payments, scores, given.run_date, output, models)
    )


def _sql(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run a read-only SQL query over the payments."""
    return Sandbox(read_payments(spark, given.payments)).select(given.statement)


def _ask(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Answer a natural-language question with SQL generated by a hosted LLM."""
    question_df = create_small_df(spark, [(1, None, given.question)], schema.QUESTIONS)
    outcomes, output = _answer_all(question_df, given)
    outcome = outcomes.first()
    if outcome.final_sql is None:
        return outcomes
    print(outcome.final_sql)
    return answers.read_answer(output.latest(), outcome.question_id)


def _ask_many(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Answer a table of questions with LLM-generated SQL and store each answer."""
    outcomes, _ = _answer_all(spark.read.parquet(given.questions), given)
    return outcomes


def _answer_all(
    questions: DataFrame, given: argparse.Namespace
) -> tuple[DataFrame, VersionedOutput]:
    spark = questions.sparkSession
    endpoint = ChatEndpoint(given.endpoint, given.language_model, given.secret_variable)
    replies = VersionedOutput(spark, f"{given.output}/replies")
    responder = ModelResponder(
        RetryingClient(endpoint), replies, given.tasks, given.calls_per_task
    )
    examples = spark.read.parquet(given.examples)
    payments = read_payments(spark, given.payments)
    output = VersionedOutput(spark, f"{given.output}/runs")
    return (
        answers.answer_questions(questions, examples, payments, responder, output),
        output,
    )


def _stream(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run or resume a streaming job."""
    return _run_streaming_job(
        _STREAMS[given.job](spark, given.inbox, given.output), given.every
    )


def _stream_scores(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Score a stream of payments with a saved classifier."""
    job = FraudScoring(spark, given.inbox, given.output, _load_scorer(spark, given))
    return _run_streaming_job(job, given.every)


def _run_streaming_job(job: StreamJob, every: str | None) -> DataFrame:
    job.start(every).awaitTermination()
    return job.read()


def _run(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run the pipeline from raw CSV exports to the dashboard, skipping completed steps."""
    workflow = Workflow(spark, given.landing, given.run_date, given.output)
    workflow.run()
    return workflow.summary()


_DATABASE_OPTIONS = "url user secret-variable source split-on split-where"
_ASSISTANT_OPTIONS = "payments examples endpoint language-model secret-variable tasks calls-per-task output"

_COMMANDS: dict[str, tuple[Command, str]] = {
    "run": (_run, "landing run-date output"),
    "load": (_load, "landing table"),
    "import-database": (_import_database, f"{_DATABASE_OPTIONS} table"),
    "merge": (_merge, "feed table"),
    "compact": (_compact, "table"),
    "monthly-rates": (_monthly_rates, "payments feed output"),
    "profile": (_profile, "payments run-date output"),
    "findings": (_findings, "payments run-date"),
    "charts": (_charts, "payments output"),
    "train": (_train, "payments run-date partitions output"),
    "drift": (_drift, "payments feed run-date"),
    "retrain": (_retrain, "feed table training trained-on cutoff run-date partitions"),
    "score": (_score, "feed training model output"),
    "dashboard": (_dashboard, "payments training scores run-date output"),
    "sql": (_sql, "payments statement"),
    "ask": (_ask, f"question {_ASSISTANT_OPTIONS}"),
    "ask-many": (_ask_many, f"questions {_ASSISTANT_OPTIONS}"),
    "stream": (_stream, "job inbox output every"),
    "stream-scores": (_stream_scores, "inbox training model output every"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in [*options.split(), "show"]:
            settings = _OPTIONS[option]
            subparser.add_argument(
                f"--{option}", required="default" not in settings, **settings
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cardlens").setLevel(logging.INFO)
    args.command(build_session(), args).show(args.show, truncate=False)
