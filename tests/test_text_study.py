"""From raw text files to written reports, and again over changed files."""

from callweave.plans import text_study


def put(folder, month, lines):
    place = folder / month
    place.mkdir(parents=True, exist_ok=True)
    (place / "lines.txt").write_bytes("\n".join(lines).encode())


def test_text_files_to_reports_and_rerun(spark, tmp_path):
    # Made-up calls: a and b live in the capital; c has no home; one line of each kind is short.
    calls, homes, out = tmp_path / "calls", tmp_path / "homes", str(tmp_path / "out")
    put(calls, "0601", ["a|b|060101|10:00:00\r", "a|b|060101|11:00:00", " 07|a|060102|10:00:00",
                        "a|c|060102|10:00:00", "a|b"])
    put(calls, "0602", ["a|b|060201|10:00:00"])
    home = ["a,C1,Mukora,Centre\r", "b,C1,Mukora,Centre", " 07,C2,Lake,North", "c,C1"]
    put(homes, "0601", home)
    put(homes, "0602", home[:3])
    arguments = spark, [f"{calls}/*"], [f"{homes}/*"], out
    text_study.write_text_study(*arguments)
    rows = {(r.month, r.id): r for r in text_study.read_text_study(spark, out).collect()}
    assert set(rows) == {("0601", "a"), ("0601", "b"), ("0601", " 07"), ("0602", "a"), ("0602", "b")}
    assert rows["0601", "b"].mean_incoming_calls == 2.0
    assert rows["0601", "a"].mean_incoming_calls == 1.5
    assert rows["0601", "a"].edge_rows == 4 and rows["0601", "b"].edge_rows == 2
    assert [r.value for r in spark.read.text(f"{out}/short_call_lines").collect()] == ["a|b"]
    assert [r.value for r in spark.read.text(f"{out}/short_home_lines").collect()] == ["c,C1"]

    put(calls, "0601", ["a|b|060101|10:00:00"])
    put(calls, "0602", ["a|c|060201|10:00:00"])
    text_study.write_text_study(*arguments)
    rows = text_study.read_text_study(spark, out).collect()
    assert {(r.month, r.id, r.edge_rows) for r in rows} == {("0601", "a", 2), ("0601", "b", 2)}
    assert spark.read.text(f"{out}/short_call_lines").count() == 0
