"""Smoke tests checking that each CLI command runs and prints its result."""

import pytest

from cardlens import cli, schema
from cardlens.models import classifiers
from cardlens.plans import training
from cardlens.session import create_small_df
from cardlens.sources.payments_table import PaymentsTable
from tests.builders import RUN_DATE, csv_line, feed, payments


@pytest.fixture
def run(spark, capsys):
    def run_command(command, **options):
        flags = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        cli.main([command, *flags])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def parquet(tmp_path):
    def write_parquet(name, df):
        df.write.parquet(str(tmp_path / name))
        return tmp_path / name

    return write_parquet


def test_report_commands(spark, run, parquet, tmp_path):
    payments_path = parquet("payments", payments(spark, {}, {}))
    models_dir = tmp_path / "models"
    assert "overview_kpis" in run(
        "profile", payments=payments_path, output=tmp_path / "profile"
    )
    assert "whisker_low" in run(
        "charts", payments=payments_path, output=tmp_path / "charts"
    )
    assert "cramers_v" in run("findings", payments=payments_path)
    assert "ks_distance" in run(
        "drift", payments=payments_path, feed=parquet("feed", feed(spark, {}))
    )
    assert "selected" in run(
        "train", payments=payments_path, output=models_dir, run_date=RUN_DATE
    )
    assert "deep_dive" in run(
        "dashboard", payments=payments_path, training=models_dir, output=tmp_path / "d"
    )


def test_retrain_command(spark, run, parquet, tmp_path):
    table_path = tmp_path / "table"
    models_dir = tmp_path / "models"
    PaymentsTable(spark, str(table_path)).append(payments(spark, {}))
    run("train", payments=table_path, output=models_dir, partitions=2)
    options = {
        "trained_on": 0,
        "cutoff": "2024-01-16",
        "feed": parquet("feed", feed(spark, {})),
    }
    assert "in_use" in run("retrain", table=table_path, training=models_dir, **options)
    assert "deep_dive" in run(
        "dashboard", payments=table_path, training=models_dir, output=tmp_path / "d"
    )


def test_run_command_end_to_end(run, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "one.csv").write_text(f"header\n{csv_line()}")
    assert "loaded_files" in run(
        "run", landing=tmp_path / "landing", output=tmp_path / "out"
    )


def test_score_and_stream_commands(spark, run, parquet, tmp_path, output):
    feed_path = parquet("feed", feed(spark, {"trans_num": "fresh", "amt": 950}))
    payments_df = payments(
        spark, *({"amt": amt, "is_fraud": amt > 5} for amt in range(10))
    )
    training.train_scorer(payments_df, RUN_DATE, output, classifiers.fit_logistic)
    options = {"training": output.root.path, "model": "logistic"}
    assert "fresh" in run(
        "score", feed=feed_path, output=tmp_path / "scores", **options
    )
    assert "fresh" in run(
        "stream-scores", inbox=feed_path, output=tmp_path / "live scores", **options
    )
    assert "fuel" in run(
        "stream", job="category-rates", inbox=feed_path, output=tmp_path / "live"
    )


def test_ask_commands(spark, run, parquet, tmp_path, monkeypatch):
    def fake_llm(prompt):
        column = "amt" if "UNRESOLVED_COLUMN" in prompt else "price"
        return f"SELECT sum({column}) AS spent FROM transactions"

    monkeypatch.setattr(cli, "ChatEndpoint", lambda *_: fake_llm)
    options = {
        "payments": parquet("payments", payments(spark, {"amt": 1}, {"amt": 2})),
        "examples": parquet(
            "examples", create_small_df(spark, [], schema.PROMPT_EXAMPLES)
        ),
        "endpoint": "https://model.invalid/chat",
        "language_model": "m",
        "output": tmp_path / "out",
    }
    questions_path = parquet(
        "questions", create_small_df(spark, [(7, None, "Total?")], schema.QUESTIONS)
    )
    stdout = run("ask", question="Total?", **options)
    assert "SELECT sum(amt)" in stdout and "|3.00 |" in stdout
    assert "corrected" in run("ask-many", questions=questions_path, **options)
