"""Headerless CSV files come back as they were written."""

import datetime as dt

from tablewise.sources.csv_table import read_headerless_csv


def test_records_come_back_exactly(spark, tmp_path):
    # Text made up for the test: quotes, separators, line breaks and white space inside fields.
    (tmp_path / "a.csv").write_bytes((
        '1,2026-03-02 00:41:48.123456,0.1,"a ""b"", c"\n'
        '2,2026-03-02 00:41:48,1.7976931348623157E308," two\r\nlines\rand\n more "\n'
        '3,,,\n'
        '3,,"",""\n'
        '4,2026-03-02 00:41:48.1,-0.0,  é x \n'
        '4,2026-03-02 00:41:48.1,-0.0,  é x \n'
    ).encode())
    rows = sorted(map(tuple, read_headerless_csv(spark, str(tmp_path), "id long, t timestamp_ntz, v double, s string").collect()), key=repr)
    t = dt.datetime(2026, 3, 2, 0, 41, 48)
    assert rows == sorted([
        (1, t.replace(microsecond=123456), 0.1, 'a "b", c'), (2, t, 1.7976931348623157e308, " two\r\nlines\rand\n more "),
        (3, None, None, None), (3, None, None, None),
        (4, t.replace(microsecond=100000), -0.0, "  é x "), (4, t.replace(microsecond=100000), -0.0, "  é x "),
    ], key=repr)
