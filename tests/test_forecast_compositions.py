"""Forecast products built from other products, checked against a pandas rebuild of the composition."""

import os

import pandas as pd
import pytest

from limnoflow.plans import jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_forecast_chlorophyll_loads_is_member_inflow_times_preferred_chlorophyll(spark, sf):
    root = data_dir(sf)
    actual = jobs.forecast_chlorophyll_loads(spark, root).toPandas()

    balance = jobs.forecast_water_balance(spark, root).toPandas()
    ext = jobs.extend_with_climatology(spark, root).toPandas()
    structures = pd.read_parquet(os.path.join(root, "structures.parquet"))
    main = structures[structures["structure"].fillna("").str.startswith("G65-") & structures["sampler"].notna()]
    main = main[["lake", "sampler"]].drop_duplicates().rename(columns={"sampler": "station"})

    chla = ext[ext["test_number"].isin([61, 179]) & ext["value"].notna()].merge(main, on="station")
    chla = chla.sort_values("test_number").drop_duplicates(["lake", "station", "run_date", "date"])
    chla = chla.rename(columns={"value": "chla", "test_number": "method"})[
        ["lake", "run_date", "date", "chla", "method"]
    ]
    expected = balance[["lake", "run_date", "member", "date", "inflow_cmd"]].merge(
        chla, on=["lake", "run_date", "date"]
    )
    expected["load"] = expected["inflow_cmd"] * expected["chla"]
    assert len(expected) > 0 or sf == "odd"
    assert_same_rows(actual, expected[list(actual.columns)])
