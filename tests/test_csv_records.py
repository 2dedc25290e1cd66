"""CSV files with line breaks in quoted fields, against Python's csv module."""

import csv
import io
import random

import pytest

from transitlake.session import scratch_dir
from transitlake.sources import csv_records
from transitlake.sources.archive import local_path


def random_files(seed):
    rng = random.Random(seed)
    letters = ["a", "b", " ", ",", '"', "\n", "\r\n", "é", ";", "\\"]
    value = lambda: "".join(rng.choice(letters) for _ in range(rng.choice([0, 1, 3, 8, 40])))
    files = {}
    for i in range(5):
        out = io.StringIO()
        writer = csv.writer(out, lineterminator="\n", quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        writer.writerows([["one", "two", "three"]] + [["x" + value(), value(), value()] for _ in range(rng.randrange(25))])
        files[f"file {i}.csv"] = out.getvalue()
    files["quote left open.csv"] = 'a,b\n1,"never closed\n2,x\n3,y\n'
    files["quotes within.csv"] = 'a,b\n5" pipe,x\n"closed"tail,"two\nlines"\n'
    return files


@pytest.mark.parametrize("block", [7, 64, 1000, 1 << 20])
def test_records_equal_the_csv_module_at_any_block_size(spark, block):
    import os

    folder, files = scratch_dir(spark, "records"), random_files(block)
    os.makedirs(local_path(folder))
    for name, text in files.items():
        with open(os.path.join(local_path(folder), name), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, str(block))
        found = csv_records.delivered_records(spark, folder).select("source_file", "line_no", "line").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    for name, text in files.items():
        reader = csv.reader(io.StringIO(text, newline=""))
        want, line = [], 1
        for record in reader:
            want.append((line, record))
            line = reader.line_num + 1
        own = sorted((r.line_no, r.line) for r in found if r.source_file == name)
        assert [(n, next(csv.reader(io.StringIO(t, newline="")))) for n, t in own] == [
            (n, [f.rstrip("\n") for f in r] if "open" in name else r) for n, r in want], name


def test_files_read_as_one_block_need_no_first_pass(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text('x,"1\n2"\n"3\n",y\n', encoding="utf-8")
    passed, starts = [], csv_records._starts
    monkeypatch.setattr(csv_records, "_starts", lambda endings: passed.append(endings.count()) or starts(endings))
    found = csv_records.delivered_records(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in found] == [(1, 'x,"1\n2"'), (3, '"3\n",y')]
    assert passed == [0]
