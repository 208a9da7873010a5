"""CSV reading with uploader-style inference, and the export round trip."""
import os
import tempfile

import pytest

from sparkeda.sources.csv_io import read_csv, write_csv

# Made-up file exercising the dialect: NA among numbers, an empty column, ISO dates,
# True/False, doubled quotes, a quoted line break, CRLF endings and a blank line.
DIALECT = ('id,amount,empty,when,flag,note\r\n'
           '1,10,,2024-01-02,True,"He said ""hi"""\r\n'
           '2,NA,,2024-01-03,False,"line one\nline two"\r\n'
           '\r\n'
           '3,2.5,,2024-02-01,True,plain\r\n')


def write_text(text):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "file.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return folder


def test_dialect_types_and_values(spark):
    df = read_csv(spark, write_text(DIALECT))
    assert dict(df.dtypes) == {"id": "bigint", "amount": "double", "empty": "double", "when": "string",
                               "flag": "boolean", "note": "string"}
    rows = {r.id: r for r in df.collect()}
    assert len(rows) == 3
    assert rows[2].amount is None and rows[1].amount == 10.0 and rows[3].amount == 2.5
    assert rows[1].note == 'He said "hi"' and rows[2].note == "line one\nline two"
    assert rows[2].flag is False and all(r.empty is None for r in rows.values())


def test_round_trip_keeps_text(spark):
    df = read_csv(spark, write_text(DIALECT))
    out = os.path.join(tempfile.mkdtemp(prefix="csv-out-"), "export")
    write_csv(df, out)
    back = read_csv(spark, out)
    assert sorted(back.collect()) == sorted(df.collect())


def test_overlong_record_is_rejected(spark):
    with pytest.raises(ValueError, match="more fields than the header"):
        read_csv(spark, write_text("a,b\n1,2\n3,4,5\n"))


def test_flag_with_gaps_stays_text(spark):
    df = read_csv(spark, write_text("k,flag\n1,True\n2,\n3,False\n"))
    assert dict(df.dtypes)["flag"] == "string"


def test_one_column_with_gaps_survives_a_round_trip(spark):
    for rows, kind in (([(1,), (None,), (3,)], "long"), ([("a",), (None,), ("b",)], "string")):
        df = spark.createDataFrame(rows, f"v {kind}")
        out = os.path.join(tempfile.mkdtemp(prefix="csv-out-"), "export")
        write_csv(df, out)
        back = read_csv(spark, out)
        assert back.dtypes == df.dtypes and sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    assert read_csv(spark, out, missing_tokens=False, schema=df.schema).count() == 3


def test_digits_before_a_line_break_are_text(spark):
    assert dict(read_csv(spark, write_text('a,b\n"12\n",1\n13,2\n')).dtypes) == {"a": "string", "b": "bigint"}
