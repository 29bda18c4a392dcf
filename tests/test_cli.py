import logging

import pytest

from riskframe import cli
from riskframe.sources.schemas import DECISION_TRAIL
from riskframe.sources.workspace import Workspace
from tests.support import read_arrow_table


@pytest.fixture(autouse=True)
def restored_log_level(spark):
    yield
    logging.getLogger("riskframe").setLevel(logging.NOTSET)


def test_every_job_has_a_subcommand_and_docstring():
    help_text = cli.build_parser().format_help()
    for name, job in cli.discover_jobs().items():
        assert name.replace("_", "-") in help_text and job.__doc__


def test_job_writes_table_and_logs_reports(spark, tiny, tmp_path, caplog):
    args = ["--source", tiny, "--output", str(tmp_path), "--format", "csv"]
    assert cli.main(["build-merchant-history", *args]) == 0
    assert list(tmp_path.glob("merchant_history/version-*/*.csv"))
    assert "cold_start_share" in caplog.text


def test_passes_options_to_job_and_saves_result(spark, tiny, tmp_path):
    args = ["--source", tiny, "--output", str(tmp_path), "--miss-costs", "3", "7"]
    assert cli.main(["cost-based-cutoff", *args]) == 0
    saved_df = Workspace(spark, str(tmp_path)).load("results/cost_based_cutoff")
    assert set(saved_df.toPandas().miss_cost) == {3, 7}


def test_looks_up_case_by_id(tiny, capsys):
    case_id = str(read_arrow_table(tiny, DECISION_TRAIL)["case_id"][-1])
    table = f"decision_trail={tiny}/decision_trail.parquet"
    assert (
        cli.main(
            ["look-up-case", "--table", table, "--case-id", case_id, "--show", "99"]
        )
        == 0
    )
    assert capsys.readouterr().out.count(case_id) == 44


def test_missing_input_prints_error_and_returns_nonzero_exit_code(tmp_path, capsys):
    assert cli.main(["join-coverage", "--source", str(tmp_path)]) == 1
    assert "payment_transactions is needed" in capsys.readouterr().err
