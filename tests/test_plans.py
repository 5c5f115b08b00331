"""Plan shapes: native parsing, broadcast dimension joins, pruned scans."""

from pathlib import Path
from feedlens.plans import feed, storage


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsers_run_without_python(spark, root01):
    for job in (feed.ingest_events, feed.ingest_mentions, feed.ingest_gkg,
                feed.explode_locations):
        text = plan(job(spark, root01))
        assert "PythonUDF" not in text and "EvalPython" not in text and "ArrowEval" not in text


def test_annotation_jobs_write_nothing(spark, root01):
    folder = spark.sparkContext.getCheckpointDir()
    before = {str(p) for p in Path(folder.removeprefix("file:")).rglob("*")}
    assert feed.theme_tone_top30(spark, root01).count() == 30
    assert {str(p) for p in Path(folder.removeprefix("file:")).rglob("*")} == before


def test_scan_reads_only_named_columns(spark, root01):
    df = storage.table_scan(spark, root01)
    read = df._jdf.queryExecution().executedPlan().toString()
    assert "MentionDocTone" not in read.split("ReadSchema")[1].split("\n")[0]


def test_command_line_runs_a_job(spark, root01, tmp_path, capsys):
    from feedlens.__main__ import jobs, main

    assert "theme_tone_top30" in jobs() and "profile_numeric" in jobs()
    out = str(tmp_path / "themes")
    main(["run", "theme_tone_top30", root01, "--out", out])
    assert spark.read.parquet(out).count() == 30
