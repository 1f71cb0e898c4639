"""Test validation and loading of CSV exports. The malformed records are synthetic."""

import gzip
from datetime import datetime
from decimal import Decimal
from itertools import product
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cardlens import schema
from cardlens.errors import SchemaMismatchError
from cardlens.operators import validation
from cardlens.plans import csv_load
from cardlens.plans.csv_load import BulkLoader
from cardlens.queries import loading
from cardlens.session import create_small_df, using_settings
from cardlens.sources import csv_exports
from cardlens.sources.folders import Folder
from cardlens.sources.payments_table import PaymentsTable
from cardlens.sources.tables import CSV_LINES
from tests.awkward_tables import write_table
from tests.builders import (
    assert_same_rows,
    collect_column,
    csv_line,
    payments,
    collect_rows,
)


def create_csv_lines_df(spark, lines, first_line_no=2):
    rows = [
        ("export.csv", line_no, line)
        for line_no, line in enumerate(lines, start=first_line_no)
    ]
    return create_small_df(spark, rows, schema.CSV_LINES)


def validated(spark, lines):
    return sorted(
        validation.validate(create_csv_lines_df(spark, lines)).collect(),
        key=lambda r: r.line_no,
    )


def test_valid_fields_are_cast_to_declared_types(spark):
    cases = [
        ("is_fraud", "1", True),
        ("is_fraud", " nO ", False),
        ("zip", "01234", "01234"),
        ("job", '"x, ""y"""', 'x, "y"'),
        ("job", '""', ""),
        ("job", "", None),
        ("job", "  ", "  "),
        ("job", "\\N", "\\N"),
        ("gender", "😀", "😀"),
        ("amt", "1.005", Decimal("1.01")),
        ("amt", '" -1.005 "', Decimal("-1.01")),
        ("amt", "0" * 50 + "7." + "4" * 50, Decimal("7.44")),
        ("cc_num", " +9223372036854775807", 2**63 - 1),
        (
            "trans_date_trans_time",
            " 2023-03-12 02:30:00 ",
            datetime(2023, 3, 12, 2, 30),
        ),
    ]
    records = validated(
        spark, [csv_line(**{column: text}) for column, text, _ in cases]
    )
    for record, (column, _, expected) in zip(records, cases, strict=True):
        assert (record.reason, record[column]) == (None, expected)


def test_validation_reports_first_invalid_column(spark):
    cases = {
        "idx": ['""', " ", "1.0", "１", "1\t", "9223372036854775808"],
        "amt": ["1e2", "NaN", '"1,5"', ".", "100000000.00", "99999999.995"],
        "gender": ["MF", "F "],
        "dob": ["2023-02-29", "2023-2-3", "0000-01-01", "2023-01-01 00:00:00"],
        "trans_date_trans_time": [
            "2023-01-01",
            "2023-01-01T00:00:00",
            "2023-01-01 23:59:60",
        ],
        "is_fraud": ["maybe", "on", "yeſ"],
        "job": ['"' + '""x' * 100_000 + '"'],
    }
    invalid_fields = [
        (column, text) for column, texts in cases.items() for text in texts
    ]
    lines = [
        csv_line(**{"is_fraud": "also bad", column: text})
        for column, text in invalid_fields
    ]
    actual = [
        (row.reason, row.bad_column, row.csv_text) for row in validated(spark, lines)
    ]
    assert actual == [
        ("value", column, line) for (column, _), line in zip(invalid_fields, lines)
    ]


def test_rejects_lines_that_do_not_parse_into_23_fields(spark):
    misquoted_lines = [
        csv_line(job=text) for text in ('"open', 'a"b', '"a"b', ' "a"', '"a" ')
    ]
    lines = ["", "," * 21, "," * 23, *misquoted_lines]
    assert {(row.reason, row.bad_column) for row in validated(spark, lines)} == {
        ("shape", None)
    }


def test_quoted_text_round_trips(spark):
    alphabet = '",\\ \t\r\n\0#a😀'
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    lines = [csv_line(job='"' + text.replace('"', '""') + '"') for text in texts]
    assert [record.job for record in validated(spark, lines)] == texts


def test_schema_cast_converts_compatible_values_and_raises_otherwise(spark):
    df = payments(spark, {}, {"amt": None})
    string_df = df.select(
        *(F.col(name).cast("string") for name in reversed(df.columns))
    )
    assert collect_rows(validation.cast_to_payment_schema(string_df)) == collect_rows(
        df
    )
    numeric_df = df.withColumns({"city_pop": F.lit(1000.0), "is_fraud": F.lit(0)})
    assert collect_rows(validation.cast_to_payment_schema(numeric_df)) == collect_rows(
        df
    )
    invalid_fields = [
        ("amt", 1e8),
        ("gender", "MF"),
        ("is_fraud", "maybe"),
        ("is_fraud", 7),
    ]
    invalid_fields += [
        ("idx", 1.7),
        ("city_pop", Decimal("12.9")),
        ("dob", datetime(1980, 1, 1, 12)),
    ]
    for column, value in invalid_fields:
        with pytest.raises(PySparkException, match=f"does not fit column {column}"):
            validation.cast_to_payment_schema(
                df.withColumn(column, F.lit(value))
            ).collect()
    with pytest.raises(SchemaMismatchError, match="zip"):
        validation.cast_to_payment_schema(df.drop("zip"))


def test_loads_all_exports_regardless_of_file_name(spark, tmp_path):
    names = [
        "выгрузка_платежей_за_январь_месяц.csv",
        "n" * 300,
        "b.csv._COPYING_",
        "",
        "_a/../.b*",
    ]
    lines = [
        {"file_name": name, "line_no": line_no, "csv_text": csv_line(idx=i)}
        for i, name in enumerate(names)
        for line_no in (1, 2)
    ]
    write_table(tmp_path, CSV_LINES, lines)
    assert sorted(
        collect_column(loading.csv_bulk_load(spark, str(tmp_path)), "idx")
    ) == [0, 1, 2, 3, 4]
    audit_df = loading.resumable_csv_load(spark, str(tmp_path))
    assert_same_rows(audit_df, [(name, "loaded", 1, 0, 1, 0) for name in names])


class TestBulkLoad:
    @pytest.fixture
    def landing(self, tmp_path):
        landing_dir = tmp_path / "landing [1]"
        landing_dir.mkdir()
        return landing_dir

    @pytest.fixture
    def new_load(self, spark, landing, tmp_path):
        def create_loader(**options):
            table = PaymentsTable(spark, str(tmp_path / "table"))
            return BulkLoader(Folder(spark, str(landing)), table, **options)

        return create_loader

    def test_each_export_loads_atomically(self, landing, new_load):
        (landing / "a b+c%.csv").write_text(
            f"{csv_line(idx=1)}\n{csv_line(idx=2, is_fraud='t')}"
        )
        (landing / "crlf.csv").write_bytes(f"\r\n{csv_line(idx=3)}\r\n".encode())
        (landing / "packed.csv.gz").write_bytes(
            gzip.compress(f"h\n{csv_line(idx=4)}\n".encode())
        )
        (landing / "gap.csv").write_text(f"h\n{csv_line(idx=5)}\n\n{csv_line(idx=6)}\n")
        (landing / "header.csv").write_text("h\n")
        (landing / "_uploading.csv").write_text(f"h\n{csv_line(idx=7)}\n")
        loader = new_load()
        loader.run()
        assert sorted(collect_column(loader.table.read(), "idx")) == [2, 3, 4]
        assert collect_column(loader.refused(), "file_name") == ["gap.csv"]
        (bad_record,) = loader.quarantine().collect()
        assert bad_record[:5] == (
            "gap.csv",
            3,
            "shape",
            None,
            "",
        ) and bad_record.file_path.endswith("/gap.csv")
        assert_same_rows(
            loader.audit(),
            [
                ("a b+c%.csv", "loaded", 1, 0, 1, 1),
                ("crlf.csv", "loaded", 1, 0, 1, 0),
                ("packed.csv.gz", "loaded", 1, 0, 1, 0),
                ("gap.csv", "refused", 3, 1, 0, 0),
                ("header.csv", "loaded", 0, 0, 0, 0),
            ],
        )

    def test_rejects_non_utf8_file(self, landing, new_load):
        (landing / "latin.csv").write_bytes(
            f"h\n{csv_line(merchant='Café')}".encode("latin-1")
        )
        loader = new_load()
        loader.run()
        assert collect_column(loader.refused(), "file_name") == ["latin.csv"]

    def test_skips_only_header_when_file_spans_partitions(
        self, spark, landing, new_load
    ):
        lines = [csv_line(idx=i) for i in range(1, 301)]
        (landing / "good.csv").write_text("\n".join(lines))
        (landing / "bad.csv").write_text(
            "\n".join([*lines[:249], "broken", *lines[250:]])
        )
        loader = new_load()
        with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
            loader.run()
        assert sorted(collect_column(loader.table.read(), "idx")) == list(range(2, 301))
        assert collect_rows(loader.quarantine(), "file_name", "line_no") == [
            ("bad.csv", 250)
        ]

    def test_rejects_multipart_export_with_one_invalid_part(
        self, spark, landing, new_load, monkeypatch
    ):
        monkeypatch.setattr(csv_exports, "_MAX_LINES_PER_PART", 4)
        loader = new_load()
        csv_exports.write_exports(
            create_csv_lines_df(spark, ["h", *[csv_line()] * 9, ""], 1), loader.landing
        )
        loader.run()
        assert len(list(landing.rglob("part-*.txt"))) == 3
        assert collect_rows(loader.audit()) == [("export.csv", "refused", 10, 1, 0, 0)]

    def test_crash_leaves_no_partial_output_and_restart_resumes(
        self, landing, new_load, monkeypatch
    ):
        for i in (1, 2):
            (landing / f"{i}.csv").write_text(f"h\n{csv_line(idx=i)}\n")
        new_load(files_per_batch=1).run(max_batches=1)

        def simulate_crash(*_):
            raise KeyboardInterrupt

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(csv_load, "require_count", simulate_crash)
            new_load().run()
        table = new_load().table
        assert collect_column(table.read(), "idx") == [1]

        new_load().run()
        new_load().run()
        assert sorted(collect_column(table.read(), "idx")) == [1, 2]
        assert table.versions.root.names() == ["v00000000", "v00000001"]

    def test_lists_landing_directory_once_per_run(self, landing, new_load, monkeypatch):
        for i in range(2):
            (landing / f"{i}.csv").write_text(f"h\n{csv_line(idx=i)}\n")
        (landing / "no lines.csv.gz").write_bytes(gzip.compress(b""))
        list_exports_spy = Mock(wraps=csv_exports.list_exports)
        monkeypatch.setattr(csv_exports, "list_exports", list_exports_spy)
        loader = new_load(files_per_batch=1)
        loader.run()
        assert list_exports_spy.call_count == 1
        assert loader.settled().count() == len(loader.table.versions.numbers()) == 3

    def test_empty_landing_directory_loads_nothing(self, new_load):
        loader = new_load()
        loader.run()
        assert loader.table.read().isEmpty() and loader.audit().isEmpty()
