import pytest

from panelwright import Store, tables
from panelwright.cli import JOBS, build_parser, main
from panelwright.operators import gates
from tests.compare import collect_sorted_rows
from tests.samples import asset, bars, write_tables

A = "US:A:equity"


@pytest.fixture
def run(spark, tmp_path):
    seed_dir = write_tables(
        tmp_path / "seed",
        dim_asset=[asset(A)],
        raw_price_daily=bars(A, "2024-01-01", [1.0, 2.0, 2.5]),
    )
    return lambda *args: main(
        ["--store", str(tmp_path / "store"), "--seed", seed_dir, *args], spark
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_job_accepts_filters_and_settings_and_prints_report(
    spark, run, tmp_path, capsys
):
    settings_path = tmp_path / "strict.toml"
    settings_path.write_text("as_of = 2024-02-01\n[screens]\nextreme_return = 0.5\n")
    output_path = str(tmp_path / "out")
    assert (
        run(
            "--output",
            output_path,
            "clean-prices",
            "--exchanges",
            "US",
            "--settings",
            str(settings_path),
        )
        == 0
    )
    assert "- clean: 2\n- extreme: 1" in capsys.readouterr().out
    assert spark.read.parquet(output_path).count() == 3

    assert run("price-history", "--asset-id", A, "--start", "2024-01-02") == 0
    assert "| 2 | 2024-01-02 | 2024-01-03 | 2.5 |" in capsys.readouterr().out
    assert run("database-status", "--derived") == 0
    assert "| clean_price_daily | 3 |" in capsys.readouterr().out


def test_named_query_reads_from_store(run, capsys):
    assert run("query", "exit_years") == 0
    assert "|2024     |1       |" in capsys.readouterr().out


def test_gate_failure_or_error_fails_build_without_stopping_other_gates(
    spark, run, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(
        gates,
        "breadth_gates",
        lambda *args: spark.range(1).selectExpr("no_such_column"),
    )
    assert run("benchmark-suite", "--anchors", f"{A},2024-01-02,2") == 1
    stdout = capsys.readouterr().out
    assert "| completeness | 1 | 0 | True |" in stdout
    assert "| independent_extract | 0 | 0 | False |" in stdout
    evidence_df = (
        Store(spark, str(tmp_path / "store"))
        .read(tables.GATE_EVIDENCE)
        .filter("gate = 'breadth'")
    )
    assert collect_sorted_rows(
        evidence_df, "passed", "contains(evidence, 'no_such_column')"
    ) == [(False, True)]
