import numpy as np
import pytest

from tamiz.operators import distributions
from tests.support import NAN, assert_rows, create_df


def test_fixed_width_bins_are_right_closed(spark):
    df = create_df(
        spark, "x double", 92.5, 92.6, -2.5, float(np.nextafter(2.5, 3)), NAN
    )
    expected = [
        ("x", 18, 90.0, 1),
        ("x", 19, 95.0, 1),
        ("x", -1, -5.0, 1),
        ("x", 1, 5.0, 1),
    ]
    assert_rows(distributions.histogram_width(df, ["x"], 5), expected)


@pytest.mark.parametrize("common_norm", [True, False])
def test_density_histograms_match_numpy(spark, common_norm):
    samples = {"a": [0.0, 1.0, 2.0, 8.0], None: [4.0, 4.0]}
    df = create_df(
        spark,
        "g string, x double, flat double",
        *[(g, x, 1.0) for g, values in samples.items() for x in values]
    )
    expected = []
    for group, values in samples.items():
        counts = np.histogram(values, 4, (0, 8))[0].tolist()
        area = 2 * (6 if common_norm else len(values))
        expected += [
            ("x", group, index, 2.0 * index, 2.0, n, n / area)
            for index, n in enumerate(counts)
        ]
    assert_rows(
        distributions.histogram_density(df, ["x", "flat"], 4, ["g"], common_norm),
        expected,
    )


@pytest.mark.parametrize(
    "values",
    [[1.0, 2.0, 2.0, 3.5, 4.0, 900.0], [5.0] * 9 + [6.0]],
    ids=["outlier", "no_iqr"],
)
def test_kernel_density_matches_exact_gaussian_kde(spark, as_if_large, values):
    stddev = np.std(values, ddof=1)
    iqr = np.subtract(*np.quantile(values, [0.75, 0.25]))
    bandwidth = float(0.9 * (min(stddev, iqr / 1.34) or stddev) * len(values) ** -0.2)
    grid = np.linspace(min(values), max(values), 64)
    densities = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(
        axis=1
    ) / (bandwidth * np.sqrt(2 * np.pi))
    expected = [
        ("x", i, float(grid[i]), bandwidth, float(d) if d >= 1e-12 else 0.0)
        for i, d in enumerate(densities)
    ]
    df = create_df(spark, "x double, flat double", *[(value, 1.0) for value in values])
    assert_rows(
        distributions.kernel_density(df, ["x", "flat"], points=64), expected, abs_tol=0
    )


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = create_df(
        spark,
        "id int, x double",
        *enumerate([-9.0, 1.0, 2.0, 2.0, 3.0, 4.0, 4.0, 7.0, 7.5])
    )
    assert_rows(
        distributions.boxplot_stats(df, ["x"]), [("x", 9, 2.0, 3.0, 4.0, 1.0, 7.0, 2)]
    )
    expected = [(0, "x", -9.0, -1.0, 7.0, "low"), (8, "x", 7.5, -1.0, 7.0, "high")]
    assert_rows(distributions.find_outliers(df, ["x"], "id"), expected)
    assert_rows(distributions.find_outliers(df, ["x"], "id", exact=False), expected)
