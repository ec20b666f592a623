"""Model fitting helpers. Fitted models are saved and reloaded so that scoring uses exactly the persisted model."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homestock.storage.files import Location
from homestock.storage.workspace import resolve_output_folder


def fit_and_save(
    pipeline: Pipeline, train_df: DataFrame, folder: str | None
) -> PipelineModel:
    """Fit the pipeline, save it to `folder` as `model-N` alongside earlier versions, and return the reloaded model."""
    models_folder = Location(
        train_df.sparkSession,
        resolve_output_folder(train_df.sparkSession, folder, "models"),
    )
    path = (models_folder / f"model-{len(models_folder.names()) + 1}").uri
    pipeline.fit(train_df).save(path)
    return PipelineModel.load(path)


def build_constant_pipeline(column: str, value: float) -> Pipeline:
    """Build a fallback pipeline that predicts a constant, for when the training data is insufficient to fit a model."""
    return Pipeline(
        stages=[
            SQLTransformer(
                statement=f"SELECT *, double({value!r}) AS {column} FROM __THIS__"
            )
        ]
    )


def robust_weight(label_col: str, threshold: float) -> Column:
    """Return 1 for labels within `threshold` of 0, with inverse-square decay beyond so outliers can't dominate a fit."""
    return F.pow(threshold / F.greatest(F.abs(label_col), F.lit(threshold)), 2)
