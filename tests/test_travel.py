import math

import pytest
from pyspark.sql import functions as F

from callweave.plans import travel


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_as_sql(spark, duck, data_dir, folder):
    base = f"{data_dir}/{folder}"
    got = {r.id: tuple(r)[1:] for r in travel.travel_radius(spark, base).collect()}
    want = {row[0]: row[1:] for row in duck(base).execute(travel.TRAVEL_RADIUS_SQL).fetchall()}
    assert got.keys() == want.keys() and got
    # Half a metre may be rounded either way.
    assert all(row == pytest.approx(want[i], rel=1e-12, abs=0.0011) for i, row in got.items())
    assert all(row[:3] == pytest.approx(want[i][:3], rel=1e-12) for i, row in got.items())


def test_positions_by_hand(spark):
    # Made-up lines for the test, some of them without a valid position.
    good = ["(a,060101,1,(0,10),(C1),1,0.5)", "(a,060101,2,(0.0,12),(C1),1,0.5)", "(b,060101,1,(-5.,+7),(C1),1,1)",
            "(c,060101,1,(1,-180)"]
    bad = ["(a,060101,3,(91,10),(C1),1,0.5)", "(a,060101,3,(x,10),(C1),1,0.5)", "(a,060101,3,1",
           "(a,060101,3,(1e1,10),(C1),1,0.5)", "(a,060101,3,(1,-180.1),(C1),1,0.5)", ""]
    folder = "cog/0601-Mobility-HourlyCOG/part-00000"
    rows = [(folder, n, line) for n, line in enumerate([*good, good[0], *bad, None])]
    rows.append(("cog/0601-Mobility-HourlyEveningCOG/part-00000", 0, "(z,060101,1,(0,10),(C1),1,0.5)"))
    positions = travel.hourly_positions(
        spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    got = {r.id: r for r in travel.radius_of_positions(positions).collect()}
    assert {i: (r.positions, r.centre_lat, r.centre_lon) for i, r in got.items()} == {
        "a": (2, 0.0, 11.0), "b": (1, -5.0, 7.0), "c": (1, 1.0, -180.0)}
    assert got["a"].radius_km == round(6371 * math.pi / 180, 3)
    assert got["b"].radius_km == got["c"].radius_km == 0
    aside = [r.line for r in travel.without_position(positions).where(F.col("line").isNotNull()).collect()]
    assert sorted(aside) == sorted(bad)
