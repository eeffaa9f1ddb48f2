import pytest

from trendscore.__main__ import main
from trendscore.jobs import all_jobs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}\n" in help_text for name in all_jobs())


def test_job_accepts_options_and_writes_output(spark, tiny, tmp_path):
    output = str(tmp_path / "form")
    main(
        [
            "team_form",
            tiny,
            "n=3",
            "--output",
            output,
            "--format",
            "csv",
            "since=2024-01-01",
        ]
    )
    output_rows = (
        spark.read.csv(output, header=True)
        .select("match_date", "avg_goals_3")
        .collect()
    )
    assert output_rows and all(row.match_date >= "2024-01-01" for row in output_rows)
