import pytest

from callweave import __main__ as command_line
from callweave.plans import network_jobs
from callweave.session import build_session


def test_submitted_settings_are_kept(spark, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert build_session(checkpoint_dir=str(tmp_path)).sparkContext.master == "local[*]"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_contact_network_is_written_by_month(spark, data_dir, tmp_path):
    base, out = f"{data_dir}/sf0.001", tmp_path / "network"
    for _ in range(2):  # a rerun leaves one copy
        command_line.main(["contact-network", "--base", base, "--out", str(out),
                           "--checkpoint-dir", str(tmp_path),
                           "--quarantine", str(tmp_path / "short")])
    written = spark.read.option("recursiveFileLookup", False).parquet(str(out))
    network = network_jobs.contact_network(spark, base)
    assert written.count() == network.count()
    months = {r.month for r in network.select("month").distinct().collect()}
    assert {f.name for f in out.iterdir() if f.is_dir()} == {f"month={m}" for m in months}


@pytest.mark.parametrize("job", ["contact-network", "district-reports", "monthly-reports"])
def test_jobs_fail_at_a_short_line(spark, data_dir, tmp_path, job):
    with pytest.raises(Exception, match="malformed"):
        command_line.main([job, "--base", f"{data_dir}/sf0.001", "--out", str(tmp_path / "out")])


def test_preview_is_part_of_the_network(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    preview = network_jobs.network_preview(spark, base)
    assert preview.count() == 10
    assert preview.exceptAll(network_jobs.contact_network(spark, base)).count() == 0


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        command_line.main(["no-such-job", "--base", "x", "--out", "y"])
