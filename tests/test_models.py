"""Models outperform simple baselines on held-out outcomes, avoid data leakage, and handle dirty or missing data."""

import math
import shutil
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from branchwork.definitions import load_sql_definition
from branchwork.models.anomalies import commission_anomalies
from branchwork.models.demotion import predict_leader_demotion
from branchwork.models.forecast import forecast_group_sales
from branchwork.models.lapse import predict_lapse
from branchwork.models.segments import segment_members
from branchwork.sources.tables import HISTORY, LEDGER, PERFORMANCE, TABLES
from tests.support import assert_matches_sql, run_sql, get_sample_dir, write_rows

# For each model: the SQL definition of its deterministic columns, its prediction column, and that column's valid range.
OUTPUTS = {
    predict_lapse: ("lapses", "lapse_probability", 0, 1),
    forecast_group_sales: ("group_points", "forecast_points", -math.inf, math.inf),
    predict_leader_demotion: ("demotions", "demotion_probability", 0, 1),
    segment_members: ("seller_profiles", "segment", 0, 4),
    commission_anomalies: ("gross_earnings", "anomaly_score", -math.inf, math.inf),
}


@pytest.fixture(scope="module")
def sample():
    return get_sample_dir("sf0.01")


def create_modified_source(
    source, target_dir, table, get_updates=lambda row: None, added=()
):
    """Copy the source tables, apply ``get_updates`` to each row of ``table``, and append the ``added`` rows to it."""
    for source_table in TABLES:
        shutil.copyfile(
            f"{source}/{source_table.name}.parquet",
            target_dir / f"{source_table.name}.parquet",
        )
    rows = pq.read_table(f"{source}/{table.name}.parquet").to_pylist()
    write_rows(
        target_dir / f"{table.name}.parquet",
        table,
        [*({**row, **(get_updates(row) or {})} for row in rows), *added],
    )
    return str(target_dir)


def compute_auc(scores, labels):
    ranks = pd.Series(list(scores)).rank().to_numpy()
    labels = np.array(labels)
    positives = labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def collect_predictions(df):
    return {row[0]: row[-1] for row in df.collect()}


@pytest.mark.parametrize("network", ["sample", "unruly", "small", "empty"])
@pytest.mark.parametrize("model", OUTPUTS)
def test_predictions_are_complete_finite_and_in_range(spark, request, model, network):
    source = request.getfixturevalue(network)
    definition_name, prediction_col, lower, upper = OUTPUTS[model]
    result = model(spark, source)
    sql = load_sql_definition(definition_name)
    assert_matches_sql(
        result.select(*(name for name, _ in run_sql(source, sql)[0])), source, sql
    )
    assert all(
        math.isfinite(value) and lower <= value <= upper
        for (value,) in result.select(prediction_col).collect()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize(
    "model, rule",
    [
        (predict_lapse, "recently_missed_periods"),
        (predict_leader_demotion, "rank_shortfalls"),
    ],
)
def test_probabilities_are_calibrated_and_outperform_baseline(
    spark, model, rule, scale
):
    members, labels, probabilities = zip(*model(spark, get_sample_dir(scale)).collect())
    baseline_scores = dict(run_sql(get_sample_dir(scale), load_sql_definition(rule))[1])
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.04)
    assert (
        compute_auc(probabilities, labels)
        > compute_auc(map(baseline_scores.get, members), labels) + 0.02
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_naive_baseline(spark, scale):
    relative_mae = "avg(abs(forecast_points - actual_points)) / avg(abs(last_points - actual_points))"
    assert (
        forecast_group_sales(spark, get_sample_dir(scale))
        .selectExpr(relative_mae)
        .first()[0]
        < 0.93
    )


@pytest.mark.parametrize("model", [predict_lapse, forecast_group_sales])
def test_rows_after_cutoff_do_not_leak_into_predictions(spark, sample, tmp_path, model):
    modified = create_modified_source(
        sample,
        tmp_path,
        HISTORY,
        lambda row: row["periodo"] == 202206 and {"puntos": Decimal(-1)},
    )
    assert collect_predictions(model(spark, modified)) == pytest.approx(
        collect_predictions(model(spark, sample)), rel=1e-9
    )


@pytest.mark.parametrize("model", [predict_lapse, forecast_group_sales])
def test_periods_missing_from_calendar_affect_predictions(
    spark, sample, tmp_path, model
):
    history = pq.read_table(f"{sample}/{HISTORY.name}.parquet").to_pylist()
    sale = next(
        row
        for row in history
        if row["periodo"] == 202205 and row["grupo"] and (row["puntos"] or 0) > 0
    )
    modified = create_modified_source(
        sample,
        tmp_path,
        HISTORY,
        added=[{**sale, "periodo": 202113, "puntos": Decimal(90_000)}],
    )
    entity_id = sale["clave" if model is predict_lapse else "grupo"]
    before, after = (
        collect_predictions(model(spark, source))[entity_id]
        for source in (sample, modified)
    )
    assert after != pytest.approx(before, rel=1e-3)


def test_own_label_does_not_leak_into_leader_score(spark, sample, tmp_path):
    before = predict_leader_demotion(spark, sample)
    leader = min(row.clave for row in before.where("NOT demoted").collect())

    def demote(row):
        return (row["clave"], row["registro_activo"]) == (leader, 1) and {
            "nivel_ant": 0
        }

    after = collect_predictions(
        predict_leader_demotion(
            spark, create_modified_source(sample, tmp_path, PERFORMANCE, demote)
        )
    )
    assert after[leader] == pytest.approx(collect_predictions(before)[leader], rel=1e-9)
    assert after != pytest.approx(collect_predictions(before))


def test_segments_converge_with_lower_inertia_than_points_quintiles(spark, sample):
    sellers = segment_members(spark, sample).orderBy("points", "clave").collect()
    features = np.array(
        [
            (row.periods_sold, row.periods_idle, math.log1p(row.points))
            for row in sellers
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        return distances[np.arange(len(labels)), labels], distances.min(axis=1)

    segments = np.array([row.segment for row in sellers])
    assigned_distances, nearest_distances = compute_squared_distances(segments)
    assert set(segments) == set(range(5))
    assert np.mean(assigned_distances == nearest_distances) > 0.98
    assert (
        assigned_distances.sum()
        < compute_squared_distances(np.arange(len(sellers)) * 5 // len(sellers))[
            0
        ].sum()
    )


def test_injected_overpayments_rank_near_the_top(spark, sample, tmp_path):
    earnings = sorted(
        row
        for row in run_sql(sample, load_sql_definition("gross_earnings"))[1]
        if row[1]
    )
    overpaid = [
        earner
        for earner, period, _, paid, _ in earnings
        if period == 202203 and paid > 10
    ][::10]

    def inflate_payment(row):
        """Inject a synthetic anomaly: multiply the selected earners' payments by 50 in one period."""
        return (
            row["periodo"] == 202203
            and row["destino"] in overpaid
            and {"importe": (row["importe"] or 0) * 50}
        )

    ranked = commission_anomalies(
        spark, create_modified_source(sample, tmp_path, LEDGER, inflate_payment)
    ).collect()
    overpaid_rows = [
        row for row in ranked if row.periodo == 202203 and row.destino in overpaid
    ]
    assert len(overpaid_rows) == len(overpaid) >= 10
    assert (
        np.mean(
            [
                row.anomaly_score > 3 and row.place <= len(overpaid) + 5
                for row in overpaid_rows
            ]
        )
        >= 0.9
    )


def test_duplicates_outliers_and_open_period_overpayments_rank_near_the_top(
    spark, sample, tmp_path
):
    """Inject three kinds of synthetic overpayment, each for the 15 earners with the most payments in one period."""
    ledger = [
        row
        for row in pq.read_table(f"{sample}/{LEDGER.name}.parquet").to_pylist()
        if (row["importe"] or 0) > 0
    ]
    by_payments = sorted(
        run_sql(sample, load_sql_definition("gross_earnings"))[1],
        key=lambda row: (-row[2], row[0]),
    )
    periods = duplicate_period, outlier_period, open_period = 202202, 202203, 202207
    overpaid = {
        period: [row[0] for row in by_payments if row[1] == period][:15]
        for period in periods
    }

    def get_payments(period):
        rows = (
            row
            for row in ledger
            if row["periodo"] == period and row["registrado"] and row["fuente"]
        )
        return [row for row in rows if row["destino"] in overpaid[period]]

    added = [
        *(
            {**row, "registrado": row["registrado"] + timedelta(0, n)}
            for row in get_payments(duplicate_period)
            for n in range(20)
        ),
        *{
            row["destino"]: {**row, "importe": row["importe"] * 100}
            for row in get_payments(outlier_period)
        }.values(),
        *({**row, "importe": row["importe"] * 50} for row in get_payments(open_period)),
    ]
    ranked = commission_anomalies(
        spark, create_modified_source(sample, tmp_path, LEDGER, added=added)
    ).collect()
    for period, earners in overpaid.items():
        overpaid_rows = [
            row for row in ranked if row.periodo == period and row.destino in earners
        ]
        assert (
            sum(row.anomaly_score > 3 and row.place <= 20 for row in overpaid_rows)
            >= 14
        )
