"""Multiple linear regression and PCA, both based on a single-pass covariance aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.domain.readings import METRICS, read_measurements
from tallyhouse.functions.numeric import varies
from tallyhouse.sources.literal import literal_frame

# Predictors are numerically collinear if their correlation matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-12
# Below this fraction of the total variance, the residual variance suffers from catastrophic
# cancellation and is recomputed directly from the residuals.
CANCELLATION_TOLERANCE = 1e-6
PM25_PREDICTORS = ("temp_c", "humidity", "wind", "no2")


@dataclass(frozen=True)
class Moments:
    """Column means and population covariances, computed over rows with no missing values."""

    n_rows: int
    means: np.ndarray
    covariance: np.ndarray
    varying: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the moments. A constant column gets covariances of exactly zero."""
        upper_indices = np.triu_indices(len(columns))
        summary = df.dropna(subset=list(columns)).agg(
            F.count("*"),
            F.array(*map(F.avg, columns)),
            F.array(
                *[F.covar_pop(columns[i], columns[j]) for i, j in zip(*upper_indices)]
            ),
            F.array(*map(varies, columns)),
        )
        n_rows, means, cov_upper, varying = summary.first()
        covariance = np.zeros((len(columns), len(columns)))
        covariance[upper_indices] = covariance.T[upper_indices] = np.array(
            cov_upper, dtype=float
        )
        covariance[~np.outer(varying, varying)] = 0.0
        return cls(n_rows, np.array(means, dtype=float), covariance, np.array(varying))


def _covariance_to_correlation(covariance: np.ndarray) -> np.ndarray:
    stddevs = np.sqrt(np.diag(covariance))
    return covariance / np.outer(stddevs, stddevs)


def fit_least_squares(
    df: DataFrame, target: str, predictors: Sequence[str]
) -> DataFrame:
    """Fit ordinary least squares with an intercept, ignoring rows with missing values.

    Returns one row per `term` with its `coefficient`, classical `std_error`, `n_rows` and
    `r_squared`. The estimates are null unless there are more rows than terms and the fit is unique.
    """
    terms = ["intercept", *predictors]
    schema = "term string, coefficient double, std_error double, n_rows bigint, r_squared double"
    moments = Moments.of(df, [*predictors, target])
    n, means = moments.n_rows, moments.means[:-1]
    cov_xx = moments.covariance[:-1, :-1]
    cov_xy = moments.covariance[:-1, -1]
    if (
        n <= len(terms)
        or not moments.varying[:-1].all()
        or np.linalg.eigvalsh(_covariance_to_correlation(cov_xx))[0]
        < COLLINEARITY_TOLERANCE
    ):
        return literal_frame(
            df.sparkSession, [(t, None, None, n, None) for t in terms], schema
        )

    slopes = np.linalg.solve(cov_xx, cov_xy)
    intercept = moments.means[-1] - slopes @ means
    target_var = moments.covariance[-1, -1]
    residual_var = target_var - slopes @ cov_xy
    if residual_var < CANCELLATION_TOLERANCE * target_var:
        fitted = sum(
            F.col(name) * slope for name, slope in zip(predictors, slopes.tolist())
        )
        (residual_var,) = df.agg(
            F.avg((F.col(target) - fitted - float(intercept)) ** 2)
        ).first()

    cov_xx_inv = np.linalg.inv(cov_xx)
    variance_factors = np.array([1 + means @ cov_xx_inv @ means, *np.diag(cov_xx_inv)])
    std_errors = np.sqrt(variance_factors * residual_var / (n - len(terms)))
    r_squared = 1 - residual_var / target_var if target_var else None
    rows = [
        (*estimate, n, r_squared)
        for estimate in zip(terms, [intercept, *slopes], std_errors)
    ]
    return literal_frame(df.sparkSession, rows, schema)


def compute_correlation_pca(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the principal components of the correlation matrix, by descending eigenvalue.

    Returns one row per `component_no` and `metric` with the `loading`, `eigenvalue` and
    `variance_share`. Signs are chosen so that each component's largest-magnitude loading is
    positive. The result is empty if any column is constant.
    """
    moments = Moments.of(df, columns)
    rows = []
    if moments.varying.all():
        eigvals, eigvecs = np.linalg.eigh(
            _covariance_to_correlation(moments.covariance)
        )
        for rank, (eigval, eigvec) in enumerate(
            zip(eigvals[::-1].clip(0), eigvecs.T[::-1]), 1
        ):
            loadings = eigvec * np.sign(eigvec[np.argmax(np.abs(eigvec))])
            rows += [
                (rank, metric, loading, eigval, eigval / len(columns))
                for metric, loading in zip(columns, loadings)
            ]
    return literal_frame(
        df.sparkSession,
        rows,
        "component_no int, metric string, loading double, eigenvalue double, variance_share double",
    )


def pm25_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress PM2.5 on weather and nitrogen dioxide, reporting standard errors."""
    readings = read_measurements(spark, data_dir, "pm25", *PM25_PREDICTORS)
    fit = fit_least_squares(readings, "pm25", PM25_PREDICTORS)
    return fit.withColumnRenamed("n_rows", "n_readings")


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the six station metrics and their explained variance."""
    return compute_correlation_pca(
        read_measurements(spark, data_dir, *METRICS), METRICS
    )
