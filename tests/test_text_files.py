"""Raw text files read back through the text readers."""

from callweave.operators import graph as gr
from callweave.sources import text_files


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_call_and_location_files_by_month(spark, tmp_path):
    # Made-up records of two monthly files.
    write(tmp_path / "calls" / "0604-Call.txt", "A|B|x|y\nB|A|x|y|extra\nA|B|x|y\n")
    write(tmp_path / "calls" / "0605-Call.txt", "C|D|x|y\n")
    calls = text_files.read_call_files(spark, [str(tmp_path / "calls")])
    got = sorted((r.month, r.src, r.dst) for r in calls.collect())
    assert got == [("0604", "A", "B"), ("0604", "A", "B"), ("0604", "B", "A"), ("0605", "C", "D")]
    write(tmp_path / "homes" / "filtered0604-Modal.csv", "A,c1,Metro,Capital\nA,c1,Metro,Capital\n")
    homes = text_files.read_location_files(spark, [str(tmp_path / "homes")],
                                           month_pattern="([0-9]{4})-Modal")
    assert [tuple(r) for r in homes.collect()] == [("0604", "A", "Metro", "Capital")]


def test_edge_list_orders_rows_as_read(spark, tmp_path):
    write(tmp_path / "edges.tsv", "a \tb\r\nb\ta\nc\tc\n")
    edges = text_files.read_edge_list(spark, str(tmp_path / "edges.tsv"))
    kept = sorted((r.src, r.dst) for r in gr.undirected_edges(edges, ["seq"]).collect())
    assert kept == [("a", "b"), ("c", "c")]


def test_part_files_consolidate_in_one_scan(spark, tmp_path):
    write(tmp_path / "cog" / "0801-Mobility-DailyModal" / "part-00000", "(a,1)\n")
    write(tmp_path / "cog" / "0802-Mobility-HourlyModal" / "part-00001", "(b,2)\n(c,3)\n")
    rows = text_files.consolidate_part_files(spark, str(tmp_path / "cog"), ["0801", "0802"],
                                             ["DailyModal", "HourlyModal"])
    got = sorted((r.month, r.product, r.line) for r in rows.collect())
    assert got == [("0801", "DailyModal", "(a,1)"), ("0802", "HourlyModal", "(b,2)"),
                   ("0802", "HourlyModal", "(c,3)")]
