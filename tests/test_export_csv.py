"""The model CSV export: values survive the round trip and part files read in name order are date-ordered."""

import datetime as dt
import glob
import os

import pandas as pd
from pyspark.sql import functions as F

from limnoflow.plans import jobs
from limnoflow.sources.sinks import export_model_csv
from tests.conftest import data_dir

COLS = ["lake", "date", "inflow_cmd", "outflow_cmd", "netflow_acft"]


def test_part_files_in_name_order_are_date_ordered(spark, tmp_path):
    wide = jobs.water_balance(spark, data_dir("sf0.01")).select(*COLS)
    # rows shuffled over several tasks and small partitions left unmerged, so the order
    # must come from the range partitioning and each lake spans several part files
    wide = wide.repartition(8, F.rand(seed=7))
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        export_model_csv(wide, str(tmp_path), partition_by=["lake"], null_token="NA", row_number=True)
    finally:
        spark.conf.set(key, before)
    folders = sorted(glob.glob(str(tmp_path / "lake=*")))
    assert folders
    for folder in folders:
        parts = sorted(glob.glob(os.path.join(folder, "part-*.csv")))
        assert len(parts) > 1
        frame = pd.concat([pd.read_csv(p, na_values=["NA"]) for p in parts if os.path.getsize(p) > 0])
        assert list(frame["date"]) == sorted(frame["date"])
        assert list(frame["row"]) == list(range(1, len(frame) + 1))


def test_files_of_few_rows_are_written_by_many_tasks(spark, tmp_path):
    days = F.to_date(F.lit("2024-01-01")).alias("date")
    rows = spark.range(40).select(F.col("id").alias("member"), days, F.lit(1.0).alias("flow"))
    export_model_csv(rows, str(tmp_path), partition_by=["member"], one_file=True)
    files = glob.glob(f"{tmp_path}/member=*/part-*.csv")
    assert len(files) == 40
    assert len({os.path.basename(f).split("-")[1] for f in files}) > 4
