"""Legacy CSV files name station, parameter and unit in their file names or headers, whatever characters they hold."""

import datetime as dt

from limnoflow.sources.workspace import read_series_csv, write_wide_series


def test_names_with_spaces_carets_plus_signs_and_underscores(spark, tmp_path):
    body = ",date,value\n0,2020-01-01,1.5\n1,2020-01-02,NA\n"
    names = {
        "S 65E_FLOW_cfs.csv": ("S 65E", "FLOW", "cfs"),
        "WX0_LAKE_RADT_KW-m^2.csv": ("WX0_LAKE", "RADT", "KW-m^2"),
        "A+B_STG_ft NGVD29.csv": ("A+B", "STG", "ft NGVD29"),
    }
    for name in names:
        (tmp_path / name).write_text(body)
    rows = read_series_csv(spark, str(tmp_path)).toPandas()
    got = set(zip(rows["station"], rows["parameter"], rows["unit"]))
    assert got == set(names.values())
    assert len(rows) == 2 * len(names)
    assert rows["value"].isna().sum() == len(names)


def test_wide_and_narrow_files_in_one_folder(spark, tmp_path):
    day = lambda k: dt.date(2020, 1, k)
    series = [("L 1_a", "STG", "ft NGVD29", day(1), 1.5), ("L 1_a", "STG", "ft NGVD29", day(2), None), ("L,2", "RADT", "KW/m^2", day(2), 3.0)]
    write_wide_series(spark.createDataFrame(series, "station string, parameter string, unit string, date date, value double"), str(tmp_path / "wide"))
    (tmp_path / "S3_FLOW_cfs.csv").write_text(",date,value\n0,2020-01-05 00:00:00,7\n1,bad,8\n")
    (tmp_path / "many.csv").write_text('date,"A,1_FLOW_cfs",B_FLOW_cfs\n2020-01-03,4,\n')
    rows = read_series_csv(spark, [str(tmp_path / "wide"), f"{tmp_path}/*.csv"])
    found = {(r["station"], r["parameter"], r["unit"], r["date"].day): r["value"] for r in rows.collect()}
    assert found == {
        ("L 1_a", "STG", "ft NGVD29", 1): 1.5, ("L 1_a", "STG", "ft NGVD29", 2): None,
        ("L,2", "RADT", "KW-m^2", 1): None, ("L,2", "RADT", "KW-m^2", 2): 3.0,
        ("S3", "FLOW", "cfs", 5): 7.0, ("A,1", "FLOW", "cfs", 3): 4.0, ("B", "FLOW", "cfs", 3): None,
    }
