"""Header aliases, CSV line parsing and the scoring checks of uploads."""

from __future__ import annotations

from strideline.sources.uploads import check_length, resolve_columns, scan_uploads

LINES = "upload_id long, line_no long, line string"


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINES)


def test_alias_rules(spark):
    headers = {
        1: "Timestamp,AX,ay,Az",
        2: "time,Accel X,Accel Y,Accel Z",
        3: "Time (s),Linear Acceleration x (m/s^2),Linear Acceleration y (m/s^2),Linear Acceleration z (m/s^2)",
        4: "time,accel_x,accel_y,accel_z",
        5: "Time,Timestamp,ax,ay,az",
        6: " Acceleration z (m/s^2), TIME ,Acceleration x (m/s^2),Acceleration y (m/s^2),Note",
    }
    df = _lines(spark, [(k, 0, v) for k, v in headers.items()])
    got = {r["upload_id"]: r for r in resolve_columns(df).collect()}
    assert [got[k]["status"] for k in range(1, 7)] == ["ok", "ok", "ok", "missing", "ambiguous", "ok"]
    assert got[4]["missing"] == ["ax", "ay", "az"]
    assert (got[6]["time_col"], got[6]["ax_col"], got[6]["ay_col"], got[6]["az_col"]) == (1, 2, 3, 0)


def test_line_parsing(spark):
    # Made-up lines covering number formats, gaps, quotes and blank lines.
    rows = [
        (1, 0, "Time (s),Note,Acceleration x (m/s^2),Acceleration y (m/s^2),Acceleration z (m/s^2)"),
        (1, 1, '0.01,"a, ""quoted"" note",1.5E+00,-2,.5'),
        (1, 2, "   "),
        (1, 3, "0.02,,NaN,n/a,ERR"),
        (1, 5, '0.03,"unclosed, note,1,2,3'),
        (1, 6, "0.04,x, 7. ,+3e-1"),
        (1, 4, ""),
    ]
    out = {r["seq"]: r for r in scan_uploads(_lines(spark, rows)).collect()}
    assert sorted(out) == [0, 1, 2, 3]
    assert (out[0]["time"], out[0]["ax"], out[0]["ay"], out[0]["az"]) == (0.01, 1.5, -2.0, None)
    assert (out[1]["ax"], out[1]["ay"], out[1]["az"]) == (None, None, None)
    assert (out[2]["time"], out[2]["ax"]) == (0.03, None)
    assert (out[3]["ax"], out[3]["ay"], out[3]["az"]) == (7.0, 0.3, None)


def test_check_length_reasons(spark):
    rows = [(1, 0, "time,ax,ay,az")] + [(1, i, f"{i / 100},1,2,3") for i in range(1, 501)]
    rows += [(2, 0, "time,ax,ay,az")] + [(2, i, f"{i / 100},1,2,3") for i in range(1, 500)]
    rows += [(3, 0, "time,ax,ay,az")] + [(3, i, f"{i / 100},,2,3") for i in range(1, 600)]
    rows += [(4, 0, "time,accel_x,ay,az"), (4, 1, "1,2,3,4")]
    rows += [(5, 0, "time,time2,ax,ay,az"), (5, 1, "1,2,3,4,5")]
    got = {r["upload_id"]: (r["samples"], r["accepted"], r["reason"]) for r in check_length(_lines(spark, rows)).collect()}
    assert got == {
        1: (500, True, None),
        2: (499, False, "too_short"),
        3: (599, False, "empty_axis"),
        4: (None, False, "missing_columns"),
        5: (None, False, "ambiguous_columns"),
    }
