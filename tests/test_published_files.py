"""Stores filled from published CSV files alone."""

import hashlib

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from pricetide.plans import jobs
from pricetide.sources.staging import StagedFileError, file_checksums


def put(folder, name, text):
    path = folder / name
    path.write_bytes(text.encode())
    return str(path)


# All rows are made up for the test.
ITEMS = 'item_code,item,unit,item_group,item_category\n-1,,,,\n7,"KOPI ""O"", 2\r\nIN 1\\",1kg,,\n8,TEH É,,,MINUMAN\n'
PREMISES = '"premise_code",premise,address,"premise_type",state,district\r\n31,KEDAI A,"No 4, Jalan 2\\",Runcit,Perlis,\r\n32,KEDAI B,,,Kedah,\r\n'


def test_fill_reload_and_force(spark, tmp_path):
    files, store = tmp_path / "a b%20", str(tmp_path / "store")
    files.mkdir()
    paths = [
        put(files, "prices_2026-03.csv", "date,premise_code,item_code,price\n2026-03-01,31,7,2.50\n2026-03-01,31,7,2.60\n2026-03-02,32,8,4\n2026-03-02,32\n"),
        put(files, "lookup_item.csv", ITEMS),
        put(files, "prices_2026-03.b2.csv", "price,item_code ,date,premise_code\n3.10,7,2026-03-01,31\n1,9,2026-03-01,31\nabc,7,2026-03-01,31\n9.90,8,2026-04-01,32\n"),
        put(files, "lookup_premise.csv", PREMISES),
    ]
    pw = jobs.load_files(spark, paths, store)
    items = {r.item_code: r for r in pw.items().collect()}
    assert items[7].item == 'KOPI "O", 2\r\nIN 1\\' and items[8].item == "TEH É" and len(items) == 2
    assert {r.premise_code: r.address for r in pw.premises().collect()} == {31: "No 4, Jalan 2\\", 32: None}
    rollup = pw.rollup().orderBy("date").collect()
    assert [(str(r.date), r.item_code, r.state, float(r.avg_price), r.sample_count, r.period) for r in rollup] == [
        ("2026-03-01", 7, "Perlis", 3.1, 1, "2026-03"), ("2026-03-02", 8, "Kedah", 4.0, 1, "2026-03"), ("2026-04-01", 8, "Kedah", 9.9, 1, "2026-04")]
    runs = {r.source_checksum: r for r in pw.current_runs().collect()}
    assert set(runs) == {hashlib.sha256(open(p, "rb").read()).hexdigest() for p in paths}
    first, second = (runs[hashlib.sha256(open(p, "rb").read()).hexdigest()] for p in (paths[0], paths[2]))
    assert (first.status, first.rows_read, first.rows_upserted, first.lines_dropped) == ("completed", 3, 3, 1)
    assert (second.rows_read, second.rows_upserted, second.rows_quarantined, second.rows_malformed) == (4, 2, 2, 1)
    assert second.unknown_codes.asDict() == {"items": [9], "premises": []}
    assert pw.wh.read(jobs.RUNS).where("unknown_codes is not null").first()["unknown_codes"] == '{"items":[9],"premises":[]}'
    facts = spark_rows(pw.facts())

    again = jobs.load_files(spark, paths, store)
    assert again.current_runs().where("status = 'skipped'").count() == 4
    assert spark_rows(again.facts()) == facts and again.rollup().count() == 3
    forced = jobs.load_files(spark, [paths[0], paths[2]], store, force=True)
    assert forced.current_runs().where("status = 'completed'").count() == 6 and spark_rows(forced.facts()) == facts

    changed = put(tmp_path, "lookup_item.csv", ITEMS.replace("TEH É", "TEH") + "9,NASI,,,\n")
    later = jobs.load_files(spark, [changed], store)
    new = {r.item_code: r for r in later.items().collect()}
    assert new[8].item == "TEH" and new[8].created_at == items[8].created_at and set(new) == {7, 8, 9}


def test_missing_empty_and_unnamed_files_are_refused(spark, tmp_path):
    empty = put(tmp_path, "prices_2026-03.csv", "")
    store = str(tmp_path / "store")
    with pytest.raises(StagedFileError, match="empty"):
        jobs.load_files(spark, [empty], store)
    with pytest.raises(StagedFileError, match="missing"):
        jobs.load_files(spark, [str(tmp_path / "prices_2026-04.csv")], store)
    with pytest.raises(ValueError, match="month"):
        jobs.load_files(spark, [put(tmp_path, "prices.csv", "date\n")], store)
    with pytest.raises(ValueError, match="lookup is empty"):
        jobs.load_files(spark, [put(tmp_path, "prices_2026-05.csv", "date,premise_code,item_code,price\n2026-05-01,1,1,1\n")], store)


def test_checksums_of_large_files_come_in_pieces(spark, tmp_path):
    paths = [put(tmp_path, f"x {k}%20.csv", "é\r\n" * k) for k in (1, 400_000)]
    found = {r.path: (r.size_bytes, r.sha256) for r in file_checksums(spark, paths, whole_bytes=100).collect()}
    assert found == {p: (len(open(p, "rb").read()), hashlib.sha256(open(p, "rb").read()).hexdigest()) for p in paths}


def test_large_file_is_hashed_in_pieces(spark, tmp_path):
    content = b"2026-07-01,13,1,3.50\n" * 2_000_000  # 42 MB
    (tmp_path / "prices_2026-07.csv").write_bytes(content)
    sums = file_checksums(spark, [str(tmp_path / "prices_2026-07.csv")])
    assert sums.first()["sha256"] == hashlib.sha256(content).hexdigest()
    assert "sha2(content" not in sums._jdf.queryExecution().toString()
