"""Bus file consolidation against Python's own CSV reader on hand-made files."""

import csv
import io

import pytest

from emporium.plans.bus import append_bus_files, consolidate_bus_files, load_bus_folder, rejected_bus_files
from emporium.sources.raw import RAW_SCHEMAS

# Made-up timetable files: reordered columns, a missing column, quoted commas,
# escaped quotes, empty fields, a repeated record, and one file with an
# unknown column.
FILES = {
    "a_bus_details_00.csv": [
        "route,fare,seats",
        '"Oslo, via Moss",12.5,40',
        "Bergen to Voss,,3",
        "Bergen to Voss,,3",
    ],
    "b_bus_details_00.csv": [
        "fare,route,seats",
        '9.0,"The ""Night"" line",',
        "7.5,Alta to Kautokeino,12",
    ],
    "c_bus_details_00.csv": [
        "route,fare",
        'Tromsø to Narvik,""',
    ],
    "d_bus_details_00.csv": [
        "route,fare,seats,wifi",
        "Molde to Ålesund,5,10,yes",
    ],
}


def _lines(spark):
    rows = [(name, i + 1, line) for name, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, RAW_SCHEMAS["bus_lines"])


def _brute_force(target):
    out = []
    for name in sorted(FILES):
        records = list(csv.reader(io.StringIO("\n".join(FILES[name]))))
        header, body = records[0], records[1:]
        if set(header) - set(target):
            continue
        for rec in body:
            values = dict(zip(header, rec))
            out.append(tuple((values.get(c) or None) for c in target))
    return out


def test_values_are_placed_by_header_name(spark):
    got = [tuple(r) for r in consolidate_bus_files(_lines(spark)).collect()]
    want = _brute_force(["route", "fare", "seats"])
    assert sorted(got, key=str) == sorted(want, key=str)
    assert ("Oslo, via Moss", "12.5", "40") in got
    assert ('The "Night" line', "9.0", None) in got
    assert got.count(("Bergen to Voss", None, "3")) == 2


def test_file_with_unknown_column_is_refused(spark):
    refused = [(r[0], list(r[1])) for r in rejected_bus_files(_lines(spark)).collect()]
    assert refused == [("d_bus_details_00.csv", ["wifi"])]


def test_header_names_may_be_quoted(spark):
    # Made-up files; one header quotes a comma and a quote sign.
    files = {"a.csv": ['"route","fare, ""old""",seats', "Oslo to Moss,3,40"], "b.csv": ['seats,"route"', "12,Alta to Voss"]}
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    got = consolidate_bus_files(spark.createDataFrame(rows, RAW_SCHEMAS["bus_lines"]))
    assert got.columns == ["route", 'fare, "old"', "seats"]
    assert sorted(map(tuple, got.collect())) == [("Alta to Voss", None, "12"), ("Oslo to Moss", "3", "40")]


def test_append_creates_then_appends(spark):
    lines = _lines(spark)
    spark.sql("DROP TABLE IF EXISTS bus_test")
    append_bus_files(spark, lines, "bus_test")
    append_bus_files(spark, lines, "bus_test")
    assert spark.table("bus_test").columns == ["route", "fare", "seats"]
    assert spark.table("bus_test").count() == 2 * len(_brute_force(["route", "fare", "seats"]))


def test_unknown_first_header_defines_nothing_else(spark):
    with pytest.raises(ValueError):
        consolidate_bus_files(spark.createDataFrame([], RAW_SCHEMAS["bus_lines"]))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_python_csv_on_the_given_tables(spark, data_root, folder):
    import os

    path = os.path.join(data_root, folder, "bus_lines.parquet")
    if not os.path.exists(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), folder, "bus_lines.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {folder} tables next to TEST_DATA_DIR")
    lines = spark.read.parquet(path)
    files: dict[str, dict[int, str]] = {}
    for name, number, line in lines.collect():
        files.setdefault(name, {})[number] = line
    first = sorted(n for n in files if 1 in files[n])[0]
    target = next(csv.reader([files[first][1]]))
    want = []
    for name in sorted(files):
        if 1 not in files[name]:
            continue
        header = next(csv.reader([files[name][1]]))
        if set(header) - set(target):
            continue
        for number in sorted(k for k in files[name] if k > 1):
            record = next(csv.reader([files[name][number]]), [])
            values = dict(zip(header, record))
            want.append(tuple((values.get(c) or None) for c in target))
    got = consolidate_bus_files(lines)
    assert got.columns == target
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_a_folder_is_loaded_by_header_name_and_keeps_earlier_rows(spark, scratch_dir):
    for name, lines in FILES.items():
        with open(f"{scratch_dir}/{name}", "w", encoding="utf-8") as file:
            file.write("\n".join(lines) + "\n")
    for name, text in {"e.csv": "", "f.csv": "route,fare,seats\n", "g.csv": '\ufeff"seats","route"\r\n 7 ,"x\'y"\r\n'}.items():
        with open(f"{scratch_dir}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    target = ["route", "fare", "seats"]
    refused = load_bus_folder(spark, scratch_dir, "folder_bus", target)
    assert [tuple(r) for r in refused.collect()] == [("d_bus_details_00.csv", ["wifi"])]
    want = _brute_force(target) + [("x'y", None, " 7 ")]
    loaded = spark.table("folder_bus")
    assert loaded.columns == ["file_name", *target]
    assert sorted((tuple(r)[1:] for r in loaded.collect()), key=str) == sorted(want, key=str)
    assert {r.file_name for r in loaded.collect()} == {"a_bus_details_00.csv", "b_bus_details_00.csv", "c_bus_details_00.csv", "g.csv"}
    load_bus_folder(spark, scratch_dir, "folder_bus", target)
    assert spark.table("folder_bus").count() == 2 * len(want)
    assert spark.table("folder_bus_rejected").count() == 2


def test_a_header_counts_in_the_first_block_of_a_file_only(spark, scratch_dir):
    records = [f"{i},route {i}" for i in range(3000)]
    with open(f"{scratch_dir}/long.csv", "w", encoding="utf-8") as file:
        file.write("\n".join(["fare,route", *records]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        load_bus_folder(spark, scratch_dir, "long_bus", ["route", "fare"])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {(r.route, r.fare) for r in spark.table("long_bus").collect()} == {(f"route {i}", str(i)) for i in range(3000)}
