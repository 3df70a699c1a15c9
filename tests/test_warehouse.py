"""Tests for table publishing, staging and the CLI."""

import os
import subprocess
import sys
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col

from jobmill import cli
from jobmill.folders import Folder
from jobmill.staging import Scratch
from tests.support import day, write_tables


def test_failed_write_preserves_previous_version(spark, out):
    out.publish("numbers", spark.range(3))
    failing_df = spark.range(100).filter(assert_true(col("id") < 99, "lost").isNull())
    with pytest.raises(Exception, match="lost"):
        out.publish("numbers", failing_df)
    assert out.read("numbers").count() == 3

    out.publish("numbers", spark.range(5))
    assert out.read("numbers").count() == 5


def test_incomplete_version_is_not_read_or_reused(spark, out):
    out.publish("numbers", spark.range(3))
    incomplete_path = Path(out.next_path("numbers"))
    incomplete_path.mkdir()

    assert out.read("numbers").count() == 3
    assert out.next_path("numbers") != str(incomplete_path)


def test_table_can_be_republished_from_its_current_version(spark, out):
    out.publish("numbers", spark.range(3))
    out.publish("numbers", out.read("numbers").filter("id > 0"))
    assert out.read("numbers").count() == 2


def test_scratch_uses_shared_dir_and_deletes_only_its_own_files(spark):
    other_staged_df = Scratch(spark).stage(spark.range(2))
    with Scratch(spark) as scratch:
        assert scratch.stage(spark.range(3)).count() == 3
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or Folder.default_scratch(spark).path
    )
    assert scratch.path.startswith(shared_dir)
    assert not Path(urlparse(scratch.path).path).exists()
    assert other_staged_df.count() == 2


def test_cli_passes_options_and_publishes_result(spark, tmp_path, out):
    probe = {"probed_at": day(2), "http_method": "HEAD", "http_status": 500}
    input_dir = write_tables(
        tmp_path / "in",
        jobs=[{"url": "a", "cif": "1"}, {"url": "b", "cif": "2"}],
        companies=[
            {"id": "1", "company": "ACME SRL"},
            {"id": "2", "company": "OTHER ACME"},
        ],
        probes=[
            {**probe, "probe_id": 1, "url": "a"},
            {**probe, "probe_id": 2, "url": "b"},
        ],
    )
    dir_args = ["--input-dir", input_dir, "--output-dir", out.folder]
    cli.main(
        [
            "check_stored_jobs",
            *dir_args,
            "--cif",
            "1",
            "--policy",
            "reachability",
            "--delete",
        ],
        spark,
    )
    assert out.read("results/check_stored_jobs").select("url").collect() == [("b",)]

    cli.main(["search_jobs", *dir_args, "--cif", "2"], spark)
    cli.main(["search_companies", *dir_args, "--value", "ACME"], spark)
    assert (
        out.read("results/search_jobs").count()
        == out.read("results/search_companies").count()
        == 1
    )

    cli.main(
        [
            "stream_host_health",
            *dir_args,
            "--checkpoint-dir",
            str(tmp_path / "progress"),
        ],
        spark,
    )
    assert (tmp_path / "progress" / "commits" / "0").exists()


def test_job_fails_when_jvm_charset_is_not_utf8(odd):
    result = subprocess.run(
        [
            sys.executable,
            "-m",
            "jobmill",
            "validate_companies",
            "--input-dir",
            odd.folder,
        ],
        cwd=Path(cli.__file__).parents[1],
        env={**os.environ, "JAVA_TOOL_OPTIONS": "-Dfile.encoding=US-ASCII"},
        capture_output=True,
        timeout=300,
    )
    assert result.returncode != 0 and b"default charset is UTF-8" in result.stderr


def test_cli_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(cli.__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert "ingest_jobs" in cli.jobs()
    assert [
        name
        for name in cli.jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []
