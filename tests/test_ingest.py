"""Document folders, CSV passenger lists, trip folders by glob and text times."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ridelake.operators.documents import extract_text, text_dumps
from ridelake.plans import ingest_jobs as ingest
from ridelake.plans import load_jobs
from ridelake.schemas import PASSENGER_COLUMNS, RAW_TRIP_COLUMNS, RAW_TRIP_TYPES
from ridelake.sinks.tables import TableRef
from tests.builders import passenger_rows
from tests.conftest import rows_of


def _write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def _doc_folder(tmp_path):
    root = str(tmp_path / "docs")
    # Made-up document contents for the test, one of them not valid UTF-8.
    _write(root, "a/one.pdf", "  Page one\n\fPage two  \n".encode())
    _write(root, "a/b/two.pdf", "Строка\fвторая".encode())
    _write(root, "bad.pdf", b"\xff\xfe\xfa not utf-8")
    _write(root, "empty.pdf", b"")
    _write(root, "upper.PDF", b"skipped")
    _write(root, "notes.txt", b"skipped")
    return root


def test_inventory_lists_pdf_names_only(spark, tmp_path):
    root = _doc_folder(tmp_path)
    got = {r.rel_path: r.length for r in ingest.document_inventory(spark, root).collect()}
    assert got == {"a/one.pdf": len("  Page one\n\fPage two  \n".encode()),
                   "a/b/two.pdf": len("Строка\fвторая".encode()), "bad.pdf": len(b"\xff\xfe\xfa not utf-8")}


def test_extraction_records_errors_per_file(spark, tmp_path):
    root = _doc_folder(tmp_path)
    got = {r.rel_path: (r.text, r.error) for r in ingest.document_texts(spark, root).collect()}
    assert got["a/one.pdf"] == ("Page one\n\n\nPage two", None)
    assert got["a/b/two.pdf"] == ("Строка\n\nвторая", None)
    assert got["bad.pdf"][0] is None and "UnicodeDecodeError" in got["bad.pdf"][1]


def test_text_dumps_equal_a_page_extractor(spark):
    # Made-up file contents: white space of all kinds, empty pages, and bytes that are not UTF-8.
    contents = [b"\n a \fb\f", b"", b"\f\f", "\u3000\u00a0x\x1c\u2028".encode(), "\U0001f600\fя".encode(), b"\xed\xa0\x80", b"a\xc0\xaf", b"a\x00b", None]
    files = spark.createDataFrame([(str(i), c) for i, c in enumerate(contents)], "path string, content binary")
    dumps = {r.path: (r.text, r.error) for r in text_dumps(files).collect()}
    assert dumps["0"] == ("a \n\nb", None)
    assert all((text is None) != (error is None) for text, error in dumps.values())
    by_function = extract_text(files, lambda content: content.decode("utf-8").split("\f"))
    assert {r.path: r.text for r in by_function.collect()} == {path: text for path, (text, _) in dumps.items()}


def test_csv_round_trips(spark, tmp_path):
    src = spark.createDataFrame(passenger_rows(), "PassengerId long, Survived int, Pclass int, Name string, "
                                "Sex string, Age double, SibSp int, Parch int, Ticket string, Fare double, "
                                "Cabin string, Embarked string")
    path = str(tmp_path / "passengers_csv")
    (src.coalesce(1).write.option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    text = ingest.read_passengers(spark, path, "text")
    assert all(t == "string" for _, t in text.dtypes) and text.columns == PASSENGER_COLUMNS
    typed = ingest.read_passengers(spark, path, "declared")
    assert rows_of(typed) == rows_of(src)
    inferred = ingest.read_passengers(spark, path, "inferred")
    assert dict(inferred.dtypes)["Age"] == "double" and dict(inferred.dtypes)["Name"] == "string"
    assert rows_of(inferred) == rows_of(src)


def test_declared_schema_nulls_bad_fields(spark, tmp_path):
    path = tmp_path / "bad.csv"
    header = ",".join(PASSENGER_COLUMNS)
    path.write_text(header + "\n1,1,x,\"A, B\",male,abc,0,0,T,1.5,,S\n")
    row = ingest.read_passengers(spark, str(path), "declared").first()
    assert row.Pclass is None and row.Age is None and row.Name == "A, B" and row.Fare == 1.5


def test_trip_folder_glob_skips_other_files(spark, built_dir, tmp_path):
    trips = spark.read.parquet(f"{built_dir}/trips.parquet")
    folder = str(tmp_path / "monthly")
    trips.write.parquet(folder)
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a data file\n")
    assert rows_of(ingest.read_trip_folder(spark, folder)) == rows_of(trips)


def test_request_time_text_parsing(spark):
    df = spark.createDataFrame([(1, "2025-07-01 10:11:12", "01/07/2025 10:11"), (2, "n/a", "31/02/2025 25:61"),
                                (3, None, "")], "trip_id long, ymd_text string, dmy_text string")
    got = {r.trip_id: (r.ymd_ts, r.dmy_ts) for r in ingest.parse_request_times(df).collect()}
    assert got[1] == (dt.datetime(2025, 7, 1, 10, 11, 12), dt.datetime(2025, 7, 1, 10, 11))
    assert got[2] == (None, None) and got[3] == (None, None)
    assert dict(ingest.parse_request_times(df).dtypes)["ymd_ts"] == "timestamp_ntz"


def test_stack_deliveries_fills_missing_columns(spark, built_dir):
    trips = spark.read.parquet(f"{built_dir}/trips.parquet")
    older = trips.drop("airport_fee").select(*reversed(trips.drop("airport_fee").columns))
    out = ingest.stack_deliveries(trips, older)
    assert out.columns == trips.columns and out.count() == 2 * trips.count()
    assert out.filter(F.col("airport_fee").isNull()).count() >= trips.count()


def test_files_of_different_layouts_become_one_table(spark, tmp_path):
    older = spark.createDataFrame([(1, 7, 3.0, 2.5, "x")], "trip_id int, PULocationID long, trip_time double, Airport_fee double, note string")
    newer = spark.createDataFrame([("0.1", 9, 2), ("n/a", None, 3)], "tips string, PULocationID int, trip_id long")
    paths = [str(tmp_path / name) for name in ("older", "newer")]
    for df, path in zip((older, newer), paths):
        df.write.parquet(path)
    for i, order in enumerate((paths, paths[::-1])):
        table = TableRef(f"tests_db.mixed_{i}", str(tmp_path / f"table_{i}"), ())
        got = load_jobs.load_mixed_layouts(spark, order, table)
        assert dict(got.dtypes) == RAW_TRIP_TYPES and got.columns == RAW_TRIP_COLUMNS
        assert rows_of(got.select("trip_id", "PULocationID", "trip_time", "airport_fee", "tips")) == [
            (1, 7, 3, 2.5, None), (2, 9, None, None, 0.1), (3, None, None, None, None)]
