"""Test that binning grids fitted per column match those fitted on unpivoted values."""

import numpy as np
import pytest

from hazecast.models.grids import Grid, fit_grids
from tests.helpers import INF, NAN, make_df, get_query_plan


def test_ungrouped_grids_match_grouped_grids_without_unpivoting(spark, capsys):
    levels = [
        None,
        NAN,
        INF,
        -INF,
        99_999,
        *np.random.default_rng(9).normal(size=395) * 40,
    ]
    rows = [(1, level, i % 7, None) for i, level in enumerate(levels)]
    df = make_df(spark, "site int, level double, day int, unknown double", rows)
    grid_sizes = {"level": 48, "day": 14, "unknown": 14}
    ungrouped_df = fit_grids(df, grid_sizes)
    by_site_df = fit_grids(df, grid_sizes, ["site"]).drop("site")
    actual = sorted(ungrouped_df.collect())
    expected = sorted(by_site_df.collect())
    assert len(actual) == 2 and [row[:-1] for row in actual] == [
        row[:-1] for row in expected
    ]
    assert [row["mean"] for row in actual] == pytest.approx(
        [row["mean"] for row in expected]
    )
    assert "Expand" not in get_query_plan(ungrouped_df, capsys)


@pytest.mark.parametrize("n_edges", [0, 3, 255, 256])
def test_bin_index_equals_number_of_edges_below_value(n_edges):
    edges = list(map(float, range(n_edges)))
    values = np.arange(-2, 600) / 2
    assert (Grid(edges).cells(values) == np.searchsorted(edges, values)).all()
