"""Dense regressors in storage: layout, weights with batch statistics, and scaler, enough to rebuild and score them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fuelflow.learn import models as ml
from fuelflow.learn import trainer
from fuelflow.learn.specs import RegressorSpec
from fuelflow.operators.features import apply_scaler


class Network(NamedTuple):
    """A trained regressor that reads raw ``columns`` and scales them by itself."""

    spec: RegressorSpec
    state: dict
    columns: list[str]
    scaler: dict[str, float]
    scaling: str        # 'minmax' or 'standard'

    def score(self, rows: DataFrame, keep: list[str], out: str = "predicted") -> DataFrame:
        """The columns ``keep`` of ``rows``, as they are, and the prediction ``out``."""
        plain = rows.withColumns({f"_kept_{c}": rows[c] for c in keep})
        scaled = apply_scaler(plain, self.columns, self.scaler, self.scaling)
        kept = [f"_kept_{c}" for c in keep]
        scored = trainer.predict(rows.sparkSession, self.spec, self.state, scaled.select(*kept, *self.columns), self.columns,
                                 out, kept)
        return scored.withColumnsRenamed(dict(zip(kept, keep, strict=True)))


def save_network(spark: SparkSession, network: Network, path: str) -> None:
    """Store a network in new folders under ``path``."""
    spec = network.spec
    layout = {"n_in": spec.n_in, "widths": spec.widths, "dropout": spec.dropout, "y_mean": spec.y_mean, "y_std": spec.y_std,
              "batch_size": spec.batch_size, "loss": spec.loss, "batch_norm": spec.batch_norm, "seed": spec.seed,
              "out_activation": spec.out_activation, "activation": spec.activation}
    weights = {k: v for k, v in network.state.items() if not k.startswith("adam.")}
    ml.save_state(spark, weights, f"{path}/model")
    ml.save_scaler(spark, network.scaler, f"{path}/scaler")
    ml.save_meta(spark, {"kind": "mlp", "features": network.columns, "scaling": network.scaling, "layout": layout},
                 f"{path}/meta")


def load_network(spark: SparkSession, path: str) -> Network:
    """Rebuild the network that :func:`save_network` stored under ``path``."""
    meta = ml.load_meta(spark, f"{path}/meta")
    return Network(RegressorSpec(**meta["layout"]), ml.load_state(spark, f"{path}/model"), meta["features"],
                   ml.load_scaler(spark, f"{path}/scaler"), meta["scaling"])
