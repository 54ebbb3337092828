"""Body-mass regression jobs over the ``bird_measurements`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import regression as M
from quarry.session import output_root
from quarry.sources.files import read_table

MODEL_NAME = "body_mass_model"


def _birds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bird_measurements")


def _model_path(spark: SparkSession) -> str:
    return f"{output_root(spark)}/models/{MODEL_NAME}"


def ml_train_body_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the model under its name (replacing an earlier one); report the numeric weights."""
    model = M.fit(_birds(spark, data_dir))
    M.save(model, _model_path(spark))
    return spark.createDataFrame(M.numeric_weights(model), "feature string, weight double")


def _trained(spark: SparkSession, data_dir: str):
    """A model fitted on the folder's birds (storing it is the training job's step)."""
    birds = _birds(spark, data_dir)
    return M.fit(birds), birds


def ml_evaluate_body_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    model, birds = _trained(spark, data_dir)
    return M.evaluate(model, birds)


def ml_predict_body_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    model, birds = _trained(spark, data_dir)
    return M.predict(model, birds)


def ml_explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    model, birds = _trained(spark, data_dir)
    return M.explain_predictions(model, birds)


def ml_global_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    model, birds = _trained(spark, data_dir)
    return M.global_explain(model, birds)
