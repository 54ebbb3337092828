"""The body-mass model against a NumPy least-squares fit on made-up birds."""

import numpy as np
import pytest

from quarry.plans import regression as M


@pytest.fixture(scope="module")
def birds(spark):
    rng = np.random.default_rng(3)
    rows = []
    species = ["A", "B", "C"]
    sexes = ["MALE", "FEMALE", None, "."]
    for i in range(300):
        s, isl, sex = species[i % 3], ["X", "Y"][i % 2], sexes[i % 4]
        cl, cd, fl = rng.normal(45, 5), rng.normal(17, 2), rng.normal(200, 10)
        y = 100 + 20 * cl + 50 * cd + 25 * fl + {"A": 0, "B": 300, "C": -200}[s] + (80 if sex == "MALE" else 0)
        y += rng.normal(0, 30)
        rows.append((i, s, isl, sex, float(cl) if i % 50 else None, float(cd), float(fl), float(y) if i % 40 else None))
    rows.append((999, "Z", "X", "MALE", 45.0, 17.0, 200.0, None))  # a species never seen in training
    return spark.createDataFrame(rows, "specimen_id bigint, species string, island string, sex string, "
                                       "culmen_length_mm double, culmen_depth_mm double, flipper_length_mm double, "
                                       "body_mass_g double")


def numpy_fit(pdf):
    train = pdf[pdf.body_mass_g.notna()].copy()
    cols = []
    for f in ("species", "island", "sex"):
        cats = sorted(train[f].fillna("<null>").unique())
        for c in cats[1:]:
            cols.append((train[f].fillna("<null>") == c).astype(float).to_numpy())
    for f in ("culmen_length_mm", "culmen_depth_mm", "flipper_length_mm"):
        cols.append(train[f].fillna(train[f].mean()).to_numpy())
    X = np.column_stack([np.ones(len(train))] + cols)
    beta, *_ = np.linalg.lstsq(X, train.body_mass_g.to_numpy(), rcond=None)
    return beta, X @ beta, train


def test_numeric_weights_and_predictions_match_least_squares(spark, birds):
    model = M.fit(birds)
    beta, pred, train = numpy_fit(birds.toPandas())
    weights = dict(M.numeric_weights(model))
    assert weights["culmen_length_mm"] == pytest.approx(beta[-3], rel=1e-6)
    assert weights["flipper_length_mm"] == pytest.approx(beta[-1], rel=1e-6)
    got = {r["specimen_id"]: r["predicted_body_mass_g"] for r in M.predict(model, birds).collect()}
    for sid, p in zip(train.specimen_id, pred):
        assert got[sid] == pytest.approx(p, rel=1e-6)
    assert got[999] is None


def test_attributions_add_up_to_prediction(spark, birds):
    model = M.fit(birds)
    terms, baseline = M._attribution_terms(model, M.training_rows(birds, M.BODY_MASS), M.BODY_MASS)
    scored = model.transform(birds).where("__known")
    exprs = [terms[f].alias(f) for f in M.BODY_MASS.features]
    for r in scored.select("predicted_body_mass_g", *exprs).collect():
        assert baseline + sum(r[f] for f in M.BODY_MASS.features) == pytest.approx(r["predicted_body_mass_g"], rel=1e-9)
    top = M.explain_predictions(model, birds).collect()
    assert all(len(r["top_feature_attributions"]) == 3 for r in top if r["specimen_id"] != 999)
    assert next(r for r in top if r["specimen_id"] == 999)["top_feature_attributions"] is None


def test_evaluation_measures(spark, birds):
    model = M.fit(birds)
    _, pred, train = numpy_fit(birds.toPandas())
    y = train.body_mass_g.to_numpy()
    r = y - pred
    got = M.evaluate(model, birds).first()
    assert got["mean_absolute_error"] == pytest.approx(np.mean(np.abs(r)), rel=1e-6)
    assert got["median_absolute_error"] == pytest.approx(np.median(np.abs(r)), rel=1e-6)
    assert got["r2_score"] == pytest.approx(1 - np.sum(r * r) / np.sum((y - y.mean()) ** 2), rel=1e-9)
    assert got["explained_variance"] == pytest.approx(1 - np.var(r) / np.var(y), rel=1e-9)
    assert got["mean_squared_log_error"] == pytest.approx(np.mean((np.log1p(y) - np.log1p(pred)) ** 2), rel=1e-6)


def test_model_round_trip(spark, birds, tmp_path):
    model = M.fit(birds)
    M.save(model, str(tmp_path / "m"))
    M.save(model, str(tmp_path / "m"))  # replacing an earlier model under the same name
    again = M.load(str(tmp_path / "m"))
    a = sorted(M.predict(model, birds).collect(), key=lambda r: r["specimen_id"])
    b = sorted(M.predict(again, birds).collect(), key=lambda r: r["specimen_id"])
    assert a == b
