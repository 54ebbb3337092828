"""Linear regression over a table: train, store, evaluate, predict and explain.

The model is unregularised least squares with an intercept. Text features become one indicator per
category seen in training (null is a category of its own), less one reference category per feature so
the design has full rank and the fit is unique; numeric features have nulls replaced by their training
mean. The fit is MLlib's normal-equation solver: executors sum ``X'X`` and ``X'y`` in one distributed
aggregation and the driver solves a system whose size is the number of encoded features.

Attribution of a source column is the sum over its encoded columns of ``weight * (value - training mean)``;
with the training mean label as baseline, baseline plus attributions equals the prediction.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.stats import exact_median


@dataclass(frozen=True)
class RegressionSpec:
    label: str
    text_features: tuple[str, ...]
    numeric_features: tuple[str, ...]

    @property
    def prediction(self) -> str:
        return f"predicted_{self.label}"

    @property
    def features(self) -> tuple[str, ...]:
        return self.text_features + self.numeric_features


BODY_MASS = RegressionSpec(
    label="body_mass_g",
    text_features=("species", "island", "sex"),
    numeric_features=("culmen_length_mm", "culmen_depth_mm", "flipper_length_mm"),
)


def _sql_text(value: str | None) -> str:
    return "NULL" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _indicator_name(feature: str, i: int) -> str:
    return f"__{feature}__{i}"


def _matches(feature: str, value: str | None) -> str:
    return f"`{feature}` IS NULL" if value is None else f"`{feature}` <=> {_sql_text(value)}"


@dataclass
class Encoding:
    """Categories of each text feature seen in training; the first one is the reference (no indicator)."""

    categories: dict[str, list[str | None]]

    def indicators(self) -> list[tuple[str, str, str | None]]:
        out = []
        for feature, cats in self.categories.items():
            for i, value in enumerate(cats[1:], start=1):
                out.append((_indicator_name(feature, i), feature, value))
        return out

    def statement(self) -> str:
        parts = ["*"]
        for name, feature, value in self.indicators():
            parts.append(f"CAST({_matches(feature, value)} AS DOUBLE) AS `{name}`")
        known = " AND ".join(
            "(" + " OR ".join(_matches(f, v) for v in cats) + ")" for f, cats in self.categories.items()
        ) or "TRUE"
        parts.append(f"({known}) AS `__known`")
        return "SELECT " + ", ".join(parts) + " FROM __THIS__"


def training_rows(df: DataFrame, spec: RegressionSpec) -> DataFrame:
    return df.where(F.col(spec.label).isNotNull())


def _independent(encoded: DataFrame, indicators: Sequence[str]) -> list[str]:
    """The indicators that an intercept and those before them don't already determine.

    With dependent ones (each island has one species, say) the normal equations have no single solution. Their matrix
    of products has a row per category, however many rows were measured.
    """
    columns = [F.lit(1.0), *map(F.col, indicators)]
    sums = encoded.agg(*(F.sum(a * b) for a in columns for b in columns)).first()
    products = np.array([x or 0.0 for x in sums]).reshape(len(columns), len(columns))
    kept = [0]
    for i in range(1, len(columns)):
        if np.linalg.matrix_rank(products[np.ix_([*kept, i], [*kept, i])]) > len(kept):
            kept.append(i)
    return [indicators[i - 1] for i in kept[1:]]


def fit(df: DataFrame, spec: RegressionSpec = BODY_MASS) -> PipelineModel:
    """Fit the model on the rows with a label. Category lists are read from a distinct aggregate."""
    train = training_rows(df, spec)
    # One pass counts every category of every text feature; the result has one row per category.
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
                                for f in spec.text_features]))
    counts = train.select(pairs.alias("p")).groupBy("p.feature", "p.value").count().collect()
    categories = {}
    for f in spec.text_features:
        rows = [r for r in counts if r["feature"] == f]
        categories[f] = [r["value"] for r in sorted(rows, key=lambda r: (-r["count"], r["value"] is None, r["value"] or ""))]
    enc = Encoding(categories)
    imputed = [f"__{c}__imputed" for c in spec.numeric_features]
    encode = SQLTransformer(statement=enc.statement())
    indicators = _independent(encode.transform(train), [n for n, _, _ in enc.indicators()])
    stages = [
        encode,
        Imputer(inputCols=list(spec.numeric_features), outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=indicators + imputed, outputCol="__features",
                        handleInvalid="keep"),
        LinearRegression(featuresCol="__features", labelCol=spec.label, predictionCol="__prediction",
                         solver="normal", regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                         standardization=False),
        SQLTransformer(statement=f"SELECT *, CASE WHEN __known THEN __prediction END AS `{spec.prediction}` "
                                 "FROM __THIS__"),
    ]
    return Pipeline(stages=stages).fit(train)


def save(model: PipelineModel, path: str) -> None:
    """Store the model under ``path``, replacing an earlier one; categories and means are part of it."""
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def _parts(model: PipelineModel):
    enc_stmt = model.stages[0].getStatement()
    imputer = model.stages[1]
    lr = model.stages[3]
    return enc_stmt, imputer, lr


def encoded_columns(model: PipelineModel, spec: RegressionSpec = BODY_MASS) -> list[tuple[str, str]]:
    """(encoded column, source column) in the model's feature order."""
    assembler = model.stages[2]
    out = []
    for name in assembler.getInputCols():
        source = next(f for f in spec.features if name.startswith(f"__{f}__"))
        out.append((name, source))
    return out


def numeric_weights(model: PipelineModel, spec: RegressionSpec = BODY_MASS) -> list[tuple[str, float]]:
    """Least-squares coefficient of each numeric feature."""
    lr = model.stages[3]
    coef = lr.coefficients.toArray()
    cols = encoded_columns(model, spec)
    return [(source, float(coef[i])) for i, (name, source) in enumerate(cols) if name.endswith("__imputed")]


def predict(model: PipelineModel, df: DataFrame, spec: RegressionSpec = BODY_MASS) -> DataFrame:
    """Input columns plus the prediction; a row with a category unseen in training gets null."""
    return model.transform(df).select(*df.columns, spec.prediction)


def evaluate(model: PipelineModel, df: DataFrame, spec: RegressionSpec = BODY_MASS) -> DataFrame:
    """Six error measures over the labelled rows, in one pass plus an exact median."""
    scored = model.transform(training_rows(df, spec)).select(
        F.col(spec.label).alias("y"), F.col(spec.prediction).alias("p")
    ).withColumn("r", F.col("y") - F.col("p"))
    stats = scored.agg(
        F.avg(F.abs("r")).alias("mean_absolute_error"),
        F.avg(F.col("r") * F.col("r")).alias("mean_squared_error"),
        F.avg(F.pow(F.log1p("y") - F.log1p("p"), 2)).alias("mean_squared_log_error"),
        F.sum(F.col("r") * F.col("r")).alias("ss_res"),
        F.var_pop("y").alias("var_y"), F.count("y").alias("n"), F.var_pop("r").alias("var_r"),
    ).first()
    median_abs = exact_median(scored.select(F.abs("r").alias("a")), "a")
    ss_tot = stats["var_y"] * stats["n"] if stats["var_y"] is not None else None
    spark = df.sparkSession
    row = (
        stats["mean_absolute_error"], stats["mean_squared_error"], stats["mean_squared_log_error"], median_abs,
        (1.0 - stats["ss_res"] / ss_tot) if ss_tot else None,
        (1.0 - stats["var_r"] / stats["var_y"]) if stats["var_y"] else None,
    )
    return spark.createDataFrame(
        [row],
        "mean_absolute_error double, mean_squared_error double, mean_squared_log_error double, "
        "median_absolute_error double, r2_score double, explained_variance double",
    )


def _attribution_terms(model: PipelineModel, train: DataFrame, spec: RegressionSpec):
    """Per source column, the expression of its attribution, using training means of the encoded columns."""
    cols = encoded_columns(model, spec)
    enc = model.stages[:3]
    encoded = PipelineModel(stages=enc).transform(train)
    means = encoded.agg(*[F.avg(F.col(n)).alias(n) for n, _ in cols], F.avg(spec.label).alias("__baseline")).first()
    coef = model.stages[3].coefficients.toArray()
    terms: dict[str, Column] = {}
    for i, (name, source) in enumerate(cols):
        term = F.lit(float(coef[i])) * (F.col(name) - F.lit(float(means[name])))
        terms[source] = term if source not in terms else terms[source] + term
    for f in spec.features:
        terms.setdefault(f, F.lit(0.0))
    return terms, float(means["__baseline"])


def explain_predictions(model: PipelineModel, df: DataFrame, spec: RegressionSpec = BODY_MASS,
                        top_k: int = 3, id_col: str = "specimen_id") -> DataFrame:
    """Prediction, baseline and the ``top_k`` attributions by magnitude (ties by name), per row."""
    terms, baseline = _attribution_terms(model, training_rows(df, spec), spec)
    scored = model.transform(df)
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), terms[f].alias("attribution")) for f in spec.features])
    ranked = F.array_sort(
        pairs,
        lambda a, b: F.when(F.abs(a["attribution"]) > F.abs(b["attribution"]), F.lit(-1))
        .when(F.abs(a["attribution"]) < F.abs(b["attribution"]), F.lit(1))
        .when(a["feature"] < b["feature"], F.lit(-1))
        .when(a["feature"] > b["feature"], F.lit(1))
        .otherwise(F.lit(0)),
    )
    return scored.select(
        id_col,
        F.col(spec.prediction).alias(spec.prediction),
        F.lit(baseline).alias("baseline_prediction_value"),
        F.when(F.col("__known"), F.slice(ranked, 1, top_k)).alias("top_feature_attributions"),
    )


def global_explain(model: PipelineModel, df: DataFrame, spec: RegressionSpec = BODY_MASS) -> DataFrame:
    """Mean absolute attribution of each source column over the training rows."""
    train = training_rows(df, spec)
    terms, _ = _attribution_terms(model, train, spec)
    scored = model.transform(train)
    wide = scored.agg(*[F.avg(F.abs(terms[f])).alias(f) for f in spec.features])
    stacked = ", ".join(f"'{f}', `{f}`" for f in spec.features)
    return wide.selectExpr(f"stack({len(spec.features)}, {stacked}) as (feature, attribution)")
