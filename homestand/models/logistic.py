"""L2-regularized logistic regression on token counts, fitted with MLlib on sparse vectors."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestand.defaults import VOCABULARY_SIZE
from homestand.frames import persisted
from homestand.operators.examples import game_count_expr
from homestand.operators.sampling import class_priors
from homestand.operators.vectors import Vectorizer
from homestand.operators.vocabulary import fit_vocabulary
from homestand.sources.storage import temporary_folder

_VARIANCE_PADDING_VALUE = 1e10


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression and its vocabulary. Falls back to ``home_win_rate`` if the vocabulary is empty."""

    home_win_rate: float
    vectorizer: Vectorizer
    regression: LogisticRegressionModel | None

    def predict(self, df: DataFrame) -> DataFrame:
        """Score each row's ``tokens``, adding ``p_home`` and ``prediction`` columns."""
        if self.regression is None:
            probabilities_df = df.withColumn("p_home", F.lit(self.home_win_rate))
        else:
            scored_df = self.regression.transform(self.vectorizer.transform(df))
            probabilities_df = scored_df.select(
                *df.columns, vector_to_array("probability")[1].alias("p_home")
            )
        return probabilities_df.selectExpr("*", "INT(p_home > 0.5) AS prediction")


def fit_logistic(
    examples: DataFrame,
    penalty: float = 0.005,
    vocabulary_size: int = VOCABULARY_SIZE,
    max_iterations: int = 200,
) -> LogisticModel | None:
    """Fit a model that minimizes mean log loss plus ``penalty`` times the sum of squared coefficients.

    Token counts are not standardized and the intercept is not regularized. Returns None unless both labels are
    present. Raises ``RuntimeError`` if the optimizer does not converge within ``max_iterations``.
    """
    home_prior = class_priors(examples).filter("label = 1").first()
    if home_prior is None or not 0 < home_prior.share < 1:
        return None
    vectorizer = Vectorizer(fit_vocabulary(examples, vocabulary_size))
    if not vectorizer.size:
        return LogisticModel(home_prior.share, vectorizer, None)

    features_df = vectorizer.transform(examples).selectExpr(
        "vector", "label", f"DOUBLE({game_count_expr(examples)}) AS weight"
    )
    estimator = LogisticRegression(
        featuresCol="vector",
        weightCol="weight",
        regParam=2 * penalty,
        standardization=False,
        maxIter=max_iterations,
    )
    padding_df = _build_variance_padding_row(
        examples, vectorizer.size, home_prior.n_games / home_prior.share
    )
    with persisted(features_df.unionByName(padding_df)) as training_df:
        model = estimator.fit(training_df)
    if model.summary.totalIterations >= max_iterations:
        raise RuntimeError(
            f"logistic regression did not converge within {max_iterations} iterations"
        )
    return LogisticModel(
        home_prior.share,
        vectorizer,
        _strip_training_summary(examples.sparkSession, model),
    )


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    Scoring serializes the whole model to the executors. The summary references the Spark session, which is no
    longer serializable once it has been used with an ``Observation``.
    """
    with temporary_folder(spark) as scratch_dir:
        model.write().session(spark).save(f"{scratch_dir}/model")
        return (
            LogisticRegressionModel.read().session(spark).load(f"{scratch_dir}/model")
        )


def _build_variance_padding_row(
    examples: DataFrame, vector_size: int, n_games: float
) -> DataFrame:
    """Build a synthetic row that adds 1 to every feature's variance, with too little weight to shift the optimum.

    MLlib scales features by their standard deviation during optimization, regardless of ``standardization``.
    For a rare token, this multiplies the penalty's curvature by roughly the number of games, so larger datasets
    need more iterations. Keeping all standard deviations near 1 removes that dependence.
    """
    return examples.sparkSession.range(1, numPartitions=1).select(
        array_to_vector(
            F.expr(f"array_repeat({_VARIANCE_PADDING_VALUE}D + id, {vector_size})")
        ).alias("vector"),
        F.lit(0).alias("label"),
        F.lit(n_games / _VARIANCE_PADDING_VALUE**2).alias("weight"),
    )
