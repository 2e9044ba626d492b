import pytest

from callweave.plans import export_audit
from helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_as_sql(spark, duck, data_dir, folder):
    base = f"{data_dir}/{folder}"
    assert_same_rows(export_audit.edge_export_audit(spark, base),
                     duck(base).execute(export_audit.EDGE_EXPORT_AUDIT_SQL))


def test_pairs_by_hand(spark):
    network = spark.createDataFrame(
        [("0601", "a", "b", "D", "D")] * 2 + [("0601", "a", "c", "D", "E")] * 2 + [("0602", "a", "b", "D", "D")],
        "month string, src string, dst string, src_district string, dst_district string")
    touching, within = "x/0601/EdgeList_network-D.csv", "x/0601/EdgeList_D.csv"
    exported = spark.createDataFrame(
        [(touching, "0601", "a", "b"), (touching, "0601", "a", "b"), (touching, "0601", "q", "r"),
         (within, "0601", "a", "b"), ("x/0601/other.csv", "0601", "a", "b")],
        "export string, month string, src string, dst string")
    compared = export_audit.compare_exports(exported, network)
    assert sorted(map(tuple, export_audit.differences(compared).collect())) == [
        (within, "0601", "a", "b", 1, 2), (touching, "0601", "a", "c", 0, 2), (touching, "0601", "q", "r", 1, 0)]
    assert sorted(map(tuple, export_audit.audit_summary(compared).collect())) == [
        (within, "0601", 0, 1, 0, 0), (touching, "0601", 1, 0, 1, 1)]
