"""Predict which leaders will be paid at a lower rank in the next performance version."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from branchwork.functions.members import is_leader
from branchwork.models.fitting import fit_logistic_regression
from branchwork.operators.versions import LIVE, PREVIOUS, select_version
from branchwork.session import run_in_parallel
from branchwork.sources.catalog import Source, read_table
from branchwork.sources.folders import materialize_with_metrics
from branchwork.sources.tables import PERFORMANCE

_VOLUME_COLUMNS = (
    "vta_personal",
    "vta_grupal",
    "vta_descendencia",
    "incorporadas_activas",
    "lideres_calificadas",
)

FEATURES = (
    "nivel_ant",
    "if(nivel < nivel_ant, 1, 0)",
    "if(nivel > nivel_ant, 1, 0)",
    "if(nivel_ant > nivel_ant_2, 1, 0)",
    *(f"log1p(greatest({volume}, 0))" for volume in _VOLUME_COLUMNS),
)


def predict_leader_demotion(
    spark: SparkSession, source: Source, folds: int = 4
) -> DataFrame:
    """Predict the probability that each leader in the previous version is paid at a lower rank in the live one.

    Features come only from the previous version. Leaders are hashed into folds by id, and each fold is scored by a
    model trained on the others, so the out-of-fold probabilities show how well future demotions can be predicted.
    """
    performance = read_table(spark, source, PERFORMANCE)
    leaders = select_version(performance, PREVIOUS, PERFORMANCE.status).filter(
        is_leader("nivel_ant")
    )
    live_ranks = (
        select_version(performance, LIVE, PERFORMANCE.status)
        .selectExpr("clave", "nivel_ant AS new_rank")
        .dropna()
    )
    examples, train_counts = materialize_with_metrics(
        leaders.join(live_ranks, "clave").selectExpr(
            "* EXCEPT (new_rank)",
            "new_rank < nivel_ant AS demoted",
            f"pmod(hash(clave), {folds:d}) AS fold",
        ),
        **{f"count_{fold}": expr(f"count_if(fold <> {fold})") for fold in range(folds)},
        **{
            f"demoted_{fold}": expr(f"count_if(fold <> {fold} AND demoted)")
            for fold in range(folds)
        },
    )

    def predict_fold(fold: int) -> Column:
        train_df = examples.filter(f"fold <> {fold}")
        probability = fit_logistic_regression(
            train_df,
            FEATURES,
            "demoted",
            train_counts[f"count_{fold}"],
            train_counts[f"demoted_{fold}"],
        )
        return when(col("fold") == fold, probability)

    fold_predictions = run_in_parallel(
        spark, *(partial(predict_fold, fold) for fold in range(folds))
    )
    return examples.select(
        "clave", "demoted", coalesce(*fold_predictions).alias("demotion_probability")
    )
