"""The jobs of the command line, run as a user runs them: twice, and on changed input."""

import datetime as dt

import pytest

from callweave import __main__ as command_line
from callweave.plans import ingest, reports, restart, travel
from callweave.sources.tables import CALL_LINES, HOME_LOCATIONS, SCHEMAS

HOMES = {"A": "Mukora,Centre", "B": "Lake,West", "C": "Lake,West", "D": "Hill,North", "E": "Hill,North"}
CALLS = {"0601": ["A|B", "B|A", "A|C"], "0602": ["A|B", "C|B", "B|C", "D|A"], "0603": ["C|A", "C|A", "D|E"]}


def land(spark, base, calls, district_lines=("ID,Name", "1,Lake,West", "2,Hill,North"), late=()):
    """Made-up landed tables: every pair in ``calls`` becomes a call line; ``late`` ones land in May 2007."""
    rows = [(f"landing/cdr/{month}/cdr-{month}01-000.txt", n, f"{pair}|{month}01|10:00:00", month,
             dt.datetime(2007, 5, 1) if (month, pair) in late else dt.datetime(2006, int(month[2:]), 2))
            for month, pairs in calls.items() for n, pair in enumerate(pairs, 1)]
    homes = [(f"landing/homes/{month}/homes-{month}-000.csv", n, f"{who},C1,{home}", month)
             for month in ("0601", "0602", "0603") for n, (who, home) in enumerate(HOMES.items(), 1)]
    tables = {"call_lines": (rows, CALL_LINES), "home_locations": (homes, HOME_LOCATIONS),
              "district_lines": (list(enumerate(district_lines, 1)), SCHEMAS["district_lines"])}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{base}/{name}.parquet")
    return str(base)


def files(folder):
    """Name and content of every part file, by folder."""
    return {str(f.relative_to(folder)): f.read_bytes() for f in folder.rglob("part-*")}


def text(folder):
    return sorted(line for f in folder.rglob("part-*.txt") for line in f.read_text().splitlines())


def test_finished_month_runs_again_alone(spark, tmp_path):
    out = tmp_path / "reports"
    run = lambda base, *more: command_line.main(["monthly-reports", "--base", base, "--out", str(out), *more])
    run(land(spark, tmp_path / "first", CALLS))
    before = files(out)
    changed = CALLS | {"0601": ["D|A"], "0602": CALLS["0602"] + ["E|A"], "0603": ["D|E"]}
    base = land(spark, tmp_path / "second", changed)
    run(base)  # everything is complete: nothing to do
    assert files(out) == before
    run(base, "--months", "0602,0603")
    after = files(out)
    assert {f for f in before if "month=0601" in f} == {f for f in after if "month=0601" in f}
    assert all(after[f] == before[f] for f in before if "month=0601" in f)
    assert restart.completed_months(spark, str(out)) == {"0601", "0602", "0603"}
    want = reports.monthly_district_scores(spark, base).where("month <> '0601'")
    got = restart.read_monthly_scores(spark, str(out)).where("month <> '0601'")
    rounded = lambda rows: sorted((r.month, r.id, round(r.pagerank, 9), r.mean_incoming_calls) for r in rows)
    assert rounded(got.collect()) == rounded(want.collect())
    # No call of 0603 touches the capital any more: all three outputs of the month are cleared.
    assert {r.month for r in got.collect()} == {"0602"}
    for name in ("scores", "mean_incoming_calls", "edge_list"):
        assert text(out / name / "month=0603") == []
        assert text(out / name / "month=0602") != []


def test_month_that_is_run_again_is_open_until_it_ends(spark, tmp_path):
    base, out = land(spark, tmp_path / "landed", CALLS), str(tmp_path / "out")
    restart.run_monthly_reports(spark, base, out)

    def stop(chunk):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        restart.run_monthly_reports(spark, base, out, months=["0601", "0602"], months_per_run=1, after_chunk=stop)
    assert restart.completed_months(spark, out) == {"0601", "0603"}
    restart.run_monthly_reports(spark, base, out)
    assert restart.completed_months(spark, out) == {"0601", "0602", "0603"}


def test_late_files_change_their_month_only(spark, tmp_path):
    late = {("0602", "D|A"), ("0603", "C|A")}
    base = land(spark, tmp_path / "landed", CALLS, late=late)
    got = restart.late_month_rerun(spark, base, "0602", out_root=str(tmp_path / "out")).collect()
    # 0602 has its late call from D; the late calls of 0603 stay out, which leaves it empty.
    assert sorted((r.month, r.id) for r in got) == [("0601", "A"), ("0601", "B"), ("0601", "C"),
                                                    ("0602", "A"), ("0602", "B"), ("0602", "D")]


def test_district_reports_clear_months_and_districts(spark, tmp_path):
    out = tmp_path / "reports"
    run = lambda base: command_line.main(["district-reports", "--base", base, "--out", str(out)])
    calls = {"0601": ["B|C", "D|E"], "0602": ["B|C"], "0603": ["D|E", "E|D"]}
    run(land(spark, tmp_path / "first", calls))
    assert text(out / "edge_list/month=0601/district=Lake") == ["(B,C)"] * 2 + ["(C,B)"] * 2
    run(land(spark, tmp_path / "second", calls | {"0601": ["D|E"], "0602": ["A|B"]}))
    for name in ("scores", "mean_incoming_calls", "edge_list"):
        left = {str(f.parent.relative_to(out / name)) for f in (out / name).rglob("part-*") if f.stat().st_size}
        assert left == {"month=0601/district=Hill", "month=0603/district=Hill"}
    assert text(out / "mean_incoming_calls/month=0601") == ["(D,1.0)", "(E,1.0)"]


def test_short_lines_fail_or_are_set_aside(spark, tmp_path):
    base = land(spark, tmp_path / "landed", CALLS)
    short = spark.createDataFrame([("f", 1, "A|B", "0601", dt.datetime(2006, 1, 2))], CALL_LINES)
    short.write.mode("append").parquet(f"{base}/call_lines.parquet")
    job = ["district-reports", "--base", base, "--out", str(tmp_path / "out")]
    with pytest.raises(Exception, match="malformed call line: A|B"):
        command_line.main(job)
    command_line.main([*job, "--quarantine", str(tmp_path / "short")])
    assert [r.line for r in spark.read.parquet(str(tmp_path / "short")).collect()] == ["A|B"]


@pytest.fixture(scope="module")
def landed(data_dir):
    return f"{data_dir}/sf0.001"


def test_radius_and_unusable_positions_are_written(spark, landed, tmp_path):
    command_line.main(["mobility", "--base", landed, "--out", str(tmp_path)])
    written = spark.read.parquet(f"{tmp_path}/travel_radius")
    assert written.count() == travel.travel_radius(spark, landed).count() > 0
    assert spark.read.parquet(f"{tmp_path}/without_position").columns == ["line"]


def test_export_audit_is_written_once(spark, landed, tmp_path):
    for _ in range(2):
        command_line.main(["export-audit", "--base", landed, "--out", str(tmp_path)])
    summary = spark.read.parquet(f"{tmp_path}/summary").collect()
    assert len({r.export for r in summary}) == len(summary) > 0
    assert spark.read.parquet(f"{tmp_path}/pairs").count() == sum(r.differ + r.missing + r.new for r in summary)


def test_mover_ranks_are_written(spark, landed, tmp_path):
    command_line.main(["mover-ranks", "--base", landed, "--out", str(tmp_path)])
    summary = spark.read.parquet(f"{tmp_path}/summary").collect()
    assert spark.read.parquet(f"{tmp_path}/movers_and_stayers").count() == sum(r.matched for r in summary)
    assert spark.read.parquet(f"{tmp_path}/around_moves").count() > 0


def test_ingest_keeps_every_line_once(spark, landed, tmp_path):
    for _ in range(2):
        command_line.main(["ingest", "--base", landed, "--out", str(tmp_path)])
    count = lambda name: spark.read.parquet(f"{tmp_path}/{name}").count()
    assert count("calls") == ingest.parse_call_lines(spark, landed).count()
    assert count("call_quarantine") == ingest.rejected_call_lines(spark, landed).count() > 0
    assert count("homes") == ingest.parse_home_locations(spark, landed).count()
