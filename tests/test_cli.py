from datetime import date

import pytest

from ledgermill.catalog import discover_jobs
from ledgermill.cli import build_parser, main
from ledgermill.sources.tables import read_transactions
from tests.support import collect_tuples


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_option_types_match_job_parameters():
    args = build_parser().parse_args(["failure_model", "in", "--cutoff", "2024-02-01"])
    assert (args.cutoff, args.output_dir) == (date(2024, 2, 1), None)


def test_parameter_without_default_is_required():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["update_daily_volume", "in", "--output-dir", "out"])


def test_runs_job_and_saves_result(spark, tiny_dir, tmp_path):
    main(
        [
            "adhoc_sql",
            tiny_dir,
            "--sql",
            "SELECT count(*) AS n FROM transactions",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "out"))) == [
        (read_transactions(spark, tiny_dir).count(),)
    ]


def test_prints_result_by_default(spark, tiny_dir, capsys):
    main(["compliance_kpis", tiny_dir])
    assert "flagged_for_review" in capsys.readouterr().out


def test_report_uses_title_author_and_threshold_options(spark, tiny_dir, tmp_path):
    options = ["--title", "Board pack", "--author", "Finance", "--threshold", "2000"]
    main(["report_markdown", tiny_dir, *options, "--save", str(tmp_path)])
    document = spark.read.parquet(str(tmp_path)).first()["markdown"]
    assert all(
        text in document for text in ("# Board pack", "**Author:** Finance", "≥$2K")
    )


def test_power_and_alpha_options_affect_sample_sizes(spark, tiny_dir, tmp_path):
    def get_total_sample_size(*options):
        main(["sample_size_plan", tiny_dir, *options, "--save", str(tmp_path)])
        return spark.read.parquet(str(tmp_path)).groupBy().sum("n_total").first()[0]

    assert (
        get_total_sample_size("--alpha", "0.2")
        < get_total_sample_size()
        < get_total_sample_size("--power", "0.95")
    )
