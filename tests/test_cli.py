"""The command-line runner."""

from crawltables.__main__ import main
from crawltables.session import scratch_path


def test_lists_jobs(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert "page_table" in out and "crawl " in out


def test_runs_a_job(spark, sf001):
    out = scratch_path(spark, "cli")
    main(["seed_urls", sf001, out])
    assert spark.read.parquet(out).columns == ["job_id", "position", "layer", "url"]
