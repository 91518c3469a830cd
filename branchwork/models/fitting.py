"""Linear models that come back as column expressions, so that scoring stays in generated code.

Features, labels and weights are SQL expressions over the examples, and must not be null.
"""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

# The penalty on coefficients weighs as much as this many examples, so it steadies small fits and fades in large ones.
PRIOR_EXAMPLES = 15
RIDGE_PENALTY = 1.0
IRLS_ITERATIONS = 2


def feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(
        expr(f"CAST(array({', '.join(features)}) AS array<double>)")
    ).alias("features")


def fit_logistic_regression(
    examples: DataFrame,
    features: Sequence[str],
    outcome: str,
    count: int,
    positives: int,
) -> Column:
    """The probability of ``outcome`` by logistic regression. It holds for ``positives`` of the ``count`` examples.

    Without examples of both kinds there is nothing to tell apart, and everyone gets the smoothed base rate.
    """
    if not 0 < positives < count:
        return lit((positives + 1) / (count + 2))
    training = examples.select(
        feature_vector(features), expr(f"double({outcome}) AS label")
    )
    model = LogisticRegression(
        regParam=PRIOR_EXAMPLES / count, family="binomial", tol=1e-4
    ).fit(training)
    return expr(
        f"1 / (1 + exp(-({model.intercept!r}D + {_linear_combination_sql(model.coefficients.toArray(), features)})))"
    )


def fit_huber_regression(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str = "1",
    outlier: float = 1.0,
) -> Column:
    """The estimate of ``label`` by ridge regression, under a Huber loss that turns linear at residuals of ``outlier``.

    Each reweighting sums the normal equations in one pass. The penalty draws the estimate towards 0, which it is
    without examples, so the same method serves any number of them. For an intercept, give the feature ``1``.
    """
    size, estimate = len(features), "0D"
    values = [
        f"double({value}) AS x{number}"
        for number, value in enumerate([*features, label])
    ]
    for reweighting in range(IRLS_ITERATIONS + 1):
        damping = (
            f"{outlier}D / greatest(abs({label} - ({estimate})), {outlier}D)"
            if reweighting
            else "1D"
        )
        weighted = examples.selectExpr(*values, f"({weight}) * {damping} AS weight")
        rows = f"posexplode(array({', '.join(f'weight * x{row}' for row in range(size))})) AS (row, factor)"
        products = (expr(f"sum(factor * x{column})") for column in range(size + 1))
        moments = np.zeros((size, size + 1))
        for row, *sums in (
            weighted.selectExpr("*", rows).groupBy("row").agg(*products).collect()
        ):
            moments[row] = sums
        estimate = _linear_combination_sql(
            np.linalg.solve(
                moments[:, :-1] + RIDGE_PENALTY * np.eye(size), moments[:, -1]
            ),
            features,
        )
    return expr(estimate)


def _linear_combination_sql(
    coefficients: Iterable[float], features: Sequence[str]
) -> str:
    return " + ".join(
        f"{float(weight)!r}D * ({feature})"
        for weight, feature in zip(coefficients, features)
    )
