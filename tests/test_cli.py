"""The command line runs the daily job and the report over a lake folder."""

from ledgerlens.cli import main
from ledgerlens.sources import lake


def test_daily_then_report(spark, small_dir, workdir, capsys):
    lines = f"{small_dir}/raw_metric_lines.parquet"
    rules = f"{small_dir}/validation_rules.parquet"
    args = ["daily", "--lines", lines, "--rules", rules, "--lake", workdir, "--date", "2025-02-18",
            "--run-ts", "2025-02-19T02:00:00Z"]
    assert main(args) == 0
    assert "silver rows written:" in capsys.readouterr().out
    assert lake.read_silver(spark, f"{workdir}/silver").count() > 0
    assert main(["report", "--lake", workdir, "--date", "2025-02-18"]) == 0
    assert "health_status" in capsys.readouterr().out


def test_daily_from_landed_files(spark, workdir, capsys):
    import os

    folder = f"{workdir.removeprefix('file:')}/landed/event_date=2024-01-15"
    os.makedirs(folder)
    with open(f"{folder}/a.jsonl", "w", encoding="utf-8") as handle:
        handle.write('{"event_id": "made-up-1", "source_system": "pos"}\nnot json\n')
    args = ["--landed", os.path.dirname(folder), "--lake", f"{workdir}/lake", "--date", "2024-01-15"]
    assert main(["daily", *args]) == 0
    assert "silver rows written: 1" in capsys.readouterr().out
    assert [(r.line_no, r.line) for r in lake.read_quarantine(spark, f"{workdir}/lake/quarantine").collect()] == [(2, "not json")]
