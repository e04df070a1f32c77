"""Fitted ratings: planted coefficients, and no better fit on a fine grid over real pairs."""

import numpy as np
import pytest
from limnoflow.plans import jobs, prepare
from limnoflow.plans.history import sampled_loads
from limnoflow.sources.tables import Tables
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_no_better_rating_on_a_fine_grid(spark, sf):
    t = Tables(spark, data_dir(sf))
    pairs = sampled_loads(jobs.daily_values(t, ["FLOW"]), t.structures, jobs.lab_daily(t, (25, 18)), {25: "P", 18: "N"}).toPandas()
    found = {(r["nutrient"], r["station"]): r for r in prepare.fit_nutrient_ratings(spark, data_dir(sf)).collect()}
    sizes = pairs.groupby(["nutrient", "station"]).size()
    assert found and {k: r["n_pairs"] for k, r in found.items()} == sizes[sizes >= 10].to_dict()
    for key, group in pairs.groupby(["nutrient", "station"]):
        if key in found:
            x, y = np.log(group["flow"].to_numpy()), np.log(group["load"].to_numpy())
            powers = x[:, None] ** np.linspace(0, 5, 2001)
            best = np.sqrt(np.mean((y[:, None] - powers * (y @ powers) / (powers**2).sum(0)) ** 2, axis=0)).min()
            r = found[key]
            assert r["rmse"] <= best * 1.0001 + 1e-7
            assert np.sqrt(np.mean((y - r["a"] * x ** r["b"]) ** 2)) == pytest.approx(r["rmse"])
