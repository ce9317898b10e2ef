"""Linear support vector regression: the epsilon-insensitive loss, which Spark ML lacks, by weighted least squares.

An error up to ``epsilon`` costs nothing, a larger one the excess. This loss is half the sum of two absolute errors,
towards ``epsilon`` above and below the target. An absolute error lies below a parabola that touches it at the present
error, so every round solves one weighted least-squares problem, and the loss never rises. A round is one pass that
adds up products of features on the executors, however many rows there are.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SMALLEST_ERROR = 1e-3       # keeps weights finite, in units of the target


def epsilon_loss(error: Column, epsilon: float) -> Column:
    return F.greatest(F.abs(error) - epsilon, F.lit(0.0))


def fit_svr(train: DataFrame, features: str, target: str, epsilon: float = 10.0, penalty: float = 1e-3,
            max_rounds: int = 50, tolerance: float = 1e-4) -> LinearRegressionModel:
    """Minimise the mean epsilon-insensitive loss plus ``penalty`` / 2 times the squared (standardised) coefficients.

    ``features`` is a vector column. Rounds end when one lowers the loss by less than the share ``tolerance``.
    """
    y, loss = F.col(target).cast("double"), None
    train = train.select(features, target).persist()      # read twice in every round
    solver = LinearRegression(featuresCol=features, labelCol="_aim", weightCol="_weight", solver="normal", regParam=penalty)
    model = LinearRegression(featuresCol=features, labelCol=target, solver="normal", regParam=penalty).fit(train)
    for _ in range(max_rounds):
        error = y - F.col("prediction")
        scored = model.transform(train)
        below, above = (0.5 / F.greatest(F.abs(error + side), F.lit(SMALLEST_ERROR)) for side in (-epsilon, epsilon))
        rows = scored.select(features, (below + above).alias("_weight"),
                             (y + epsilon * (above - below) / (below + above)).alias("_aim"),
                             epsilon_loss(error, epsilon).alias("_loss"))
        now, weight = rows.agg(F.avg("_loss"), F.avg("_weight")).first()
        if loss is not None and loss - now <= tolerance * loss:
            break
        # The solver divides the squared errors by the sum of the weights; the penalty has to keep pace.
        loss, model = now, solver.copy({solver.regParam: penalty / weight}).fit(rows)
    train.unpersist()
    return model
