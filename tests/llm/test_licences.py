import subprocess
import sys
import textwrap
import zipfile
from pathlib import Path

from corpus_tables import DOCUMENTS, by_id, documents
from pyspark.sql import functions as F

from callweave.llm import licences
from callweave.llm.licence_texts import APACHE_NOTICE, BSD_TEXTS, FILES, ISC_DISCLAIMER, ISC_GRANT
from callweave.llm.licence_texts import MIT_GRANT


def test_entire_texts_and_notices(spark):
    texts = ["Copyright (c) 2020 Someone\n\n" + MIT_GRANT.upper().replace("SUBLICENSE", "Sub-licence"),
             "Prose.\n  licensed under CC-BY-NC 4.0\nMore prose.\nReleased under the MIT Licence!",
             "We write about text licensed under CC BY-NC 4.0. in passing.",
             APACHE_NOTICE.replace("\n", " "), APACHE_NOTICE + " Not.", "", None, "...", "© 2020 X"]
    table = documents(spark, texts).withColumn("digest", F.lit(1)).withColumn("whole", F.lit(1))
    got = {i: (r.text_licence, r.line_licences) for i, r in
           by_id(licences.scan_licences(table, licences.known_licences(spark))).items()}
    assert got == {0: ("MIT", []), 1: (None, ["CC-BY-NC-4.0", "MIT"]), 2: (None, []),
                   3: ("Apache-2.0", ["Apache-2.0"]), 4: (None, []), 5: (None, []), 6: (None, []),
                   7: (None, []), 8: (None, [])}


def test_usual_licence_files_in_several_widths(spark):
    isc = (ISC_GRANT + ", provided that the above copyright notice and this permission notice "
           "appear in all copies.\n\n" + ISC_DISCLAIMER)
    bodies = [("MIT License", "MIT", MIT_GRANT), ("ISC License", "ISC", isc),
              *((f"BSD {name[4]}-Clause License", name, text) for name, text in BSD_TEXTS)]
    files = [(name, (FILES / f"{name}.txt").read_text(encoding="utf-8")) for name in (
        "Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC-BY-SA-4.0")]
    texts, want = [], []
    for width in (40, 57, 65, 72, 80, 100, 10_000):
        wrap = lambda text: "\n\n".join(textwrap.fill(p, width, break_long_words=False) for p in text.split("\n\n"))
        for title, name, body in bodies:
            holder = "Copyright (c) 2021, Someone" if width % 2 else "Copyright Someone Else"
            texts.append(f"{title}\n\n{holder}\nAll rights reserved.\n\n{wrap(body)}\n")
            want.append(name)
        for name, text in files:
            # Paragraphs with a copyright line keep their lines.
            texts.append("\n\n".join(p if "Copyright (C)" in p or "Copyright [" in p else wrap(p)
                                     for p in text.split("\n\n")))
            want.append(name)
    got = by_id(licences.scan_licences(documents(spark, texts), licences.known_licences(spark)))
    assert [got[i].text_licence for i in range(len(texts))] == want


def test_repeated_rows_and_empty_table(spark):
    table = documents(spark, ["Released under the MIT License."])
    known = licences.known_licences(spark)
    twice = licences.scan_licences(table.union(table), known).collect()
    assert [(r.text_licence, r.line_licences) for r in twice] == [("MIT", ["MIT"])] * 2
    assert licences.scan_licences(table.limit(0), known).count() == 0
    assert licences.scan_licences(table, known.limit(0)).first().text_licence is None


def test_notices_of_the_corpus_are_found(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    found = licences.document_licences(spark, base)
    lines = spark.read.parquet(f"{base}/documents.parquet").where(
        r"text rlike '(?m)^(Licensed|Released) under [A-Z].*\\.$'")
    assert found.where("size(line_licences) > 0").count() >= lines.count()


def test_rows_without_id_have_their_own_licences(spark):
    texts = ["Released under the MIT License.", "Nothing.", "Licensed under CC0 1.0."]
    rows = [(None, text, None, None, None) for text in texts * 2]
    found = licences.scan_licences(spark.createDataFrame(rows, DOCUMENTS), licences.known_licences(spark))
    assert sorted((r.text_licence or "", r.line_licences) for r in found.collect()) == [
        ("", []), ("", []), ("CC0-1.0", ["CC0-1.0"]), ("CC0-1.0", ["CC0-1.0"]), ("MIT", ["MIT"]), ("MIT", ["MIT"])]


def test_zipped_package_has_all_texts(tmp_path):
    package = Path(licences.__file__).parents[1]
    with zipfile.ZipFile(tmp_path / "callweave.zip", "w") as zipped:
        for file in package.rglob("*"):
            if file.suffix in (".py", ".txt"):
                zipped.write(file, file.relative_to(package.parent))
    code = "from callweave.llm import licence_texts as t; print(t.__file__, len(t.KNOWN_LICENCES))"
    printed = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, capture_output=True, text=True, check=True,
                             env={"PYTHONPATH": str(tmp_path / "callweave.zip")}).stdout.split()
    assert "callweave.zip" in printed[0]
    assert int(printed[1]) == len(licences.KNOWN_LICENCES)
