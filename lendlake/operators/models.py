"""Models on lending data with Spark ML: segments, approval probability, answer probability.

Feature preparation handles nulls and unseen values instead of dropping
rows: numeric features are imputed (median) and flagged, categorical
features are indexed with an extra bucket for null and unseen values.
Training and scoring are distributed Spark ML jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _numeric_stages(cols: list[str]) -> tuple[list, list[str]]:
    """Imputer (median) plus a 0/1 missing flag per numeric column."""
    imputed = [f"{c}__imp" for c in cols]
    return [Imputer(inputCols=[f"{c}__d" for c in cols], outputCols=imputed, strategy="median")], \
        imputed + [f"{c}__missing" for c in cols]


def _prepare_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    out = df
    for c in cols:
        out = (out.withColumn(f"{c}__d", F.col(c).cast("double"))
               .withColumn(f"{c}__missing", F.col(c).isNull().cast("double")))
    return out


def _categorical_stages(cols: list[str]) -> tuple[list, list[str]]:
    """Index (null and unseen values go to their own bucket) and one-hot encode."""
    idx = [f"{c}__idx" for c in cols]
    vec = [f"{c}__vec" for c in cols]
    return [StringIndexer(inputCols=[f"{c}__s" for c in cols], outputCols=idx, handleInvalid="keep"),
            OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep")], vec


def _prepare_categorical(df: DataFrame, cols: list[str]) -> DataFrame:
    out = df
    for c in cols:
        out = out.withColumn(f"{c}__s", F.col(c).cast("string"))
    return out


# ---------------------------------------------------------------- approval probability

APPROVAL_NUMERIC = ["credit_score", "requested_amount", "term_months"]
APPROVAL_CATEGORICAL = ["product_type", "channel", "region_code"]


def approval_training_rows(apps: DataFrame) -> DataFrame:
    """Decided rows (approved = 1, rejected = 0), repeats included."""
    label = F.when(F.col("decision_status") == "approved", 1).when(F.col("decision_status") == "rejected", 0)
    return apps.where(F.col("decision_status").isin("approved", "rejected")).withColumn("label", label.cast("int"))


def _prepare_approval(df: DataFrame) -> DataFrame:
    out = _prepare_numeric(df, APPROVAL_NUMERIC)
    # Score and amount interact strongly with approval; give the model their log scale too.
    out = out.withColumn("log_amount__d", F.log1p(F.greatest(F.col("requested_amount").cast("double"), F.lit(0.0))))
    out = out.withColumn("log_amount__missing", F.col("requested_amount").isNull().cast("double"))
    return _prepare_categorical(out, APPROVAL_CATEGORICAL)


def fit_approval_classifier(training: DataFrame) -> PipelineModel:
    """Logistic regression on score, amount, term, product, channel and region."""
    num_stages, num_cols = _numeric_stages(APPROVAL_NUMERIC + ["log_amount"])
    cat_stages, cat_cols = _categorical_stages(APPROVAL_CATEGORICAL)
    assembler = VectorAssembler(inputCols=num_cols + cat_cols, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    pipeline = Pipeline(stages=[*num_stages, *cat_stages, assembler, scaler, lr])
    return pipeline.fit(_prepare_approval(training))


def score_approval(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """application_id, label and p_approved for each row (equal features, equal probability)."""
    scored = model.transform(_prepare_approval(rows))
    return scored.select("application_id", "label",
                         F.get(vector_to_array("probability"), 1).alias("p_approved"))


def approval_classifier(apps: DataFrame, model_path: str | None = None) -> DataFrame:
    """Fit on decided applications, optionally save the model, and score the same rows."""
    training = approval_training_rows(apps)
    model = fit_approval_classifier(training)
    if model_path:
        model.write().overwrite().save(model_path)
    return score_approval(model, training)


def area_under_roc(scored: DataFrame) -> float:
    """Area under the ROC curve of p_approved against label."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="p_approved", labelCol="label",
                                       metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn("label", F.col("label").cast("double")))


# ---------------------------------------------------------------- applicant segments

SEGMENT_FEATURES = ["credit_score", "requested_amount", "term_months"]


def applicant_segments(apps: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means segments on credit score, requested amount and term, as a portfolio profile.

    Features are imputed and standardized, so that amount (in currency
    units) does not dominate score and term.  Output: one row per segment
    with its size and the mean raw features.
    """
    prepared = _prepare_numeric(apps, SEGMENT_FEATURES)
    num_stages, num_cols = _numeric_stages(SEGMENT_FEATURES)
    imputed = [c for c in num_cols if c.endswith("__imp")]
    assembler = VectorAssembler(inputCols=imputed, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    km = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=30)
    model = Pipeline(stages=[*num_stages, assembler, scaler, km]).fit(prepared)
    assigned = model.transform(prepared)
    return (assigned.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("n_applications"),
                 F.avg("credit_score").alias("avg_credit_score"),
                 F.avg("requested_amount").alias("avg_requested_amount"),
                 F.avg("term_months").alias("avg_term_months"),
                 F.avg((F.col("decision_status") == "approved").cast("double")).alias("approved_share"))
            .withColumn("segment", F.col("segment").cast("int")))


# ---------------------------------------------------------------- call answer model

def call_answer_model(calls: DataFrame) -> DataFrame:
    """Probability that a call is answered per campaign, region and hour of day.

    A logistic regression on campaign, region and hour (one-hot), trained on
    calls with a status and a time; the output is the schedule table: each
    observed (campaign, region, hour) with its call count, observed answer
    rate and predicted answer probability.
    """
    rows = (calls.where(F.col("call_status").isNotNull() & F.col("call_time").isNotNull())
            .withColumn("hour", F.hour("call_time"))
            .withColumn("label", (F.col("call_status") == "answered").cast("double")))
    cats = ["campaign_type", "region_code", "hour"]
    prepared = _prepare_categorical(rows, cats)
    cat_stages, cat_cols = _categorical_stages(cats)
    assembler = VectorAssembler(inputCols=cat_cols, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01)
    model = Pipeline(stages=[*cat_stages, assembler, lr]).fit(prepared)
    cells = (rows.groupBy(*cats)
             .agg(F.count(F.lit(1)).alias("n_calls"), F.avg("label").alias("answer_rate")))
    scored = model.transform(_prepare_categorical(cells, cats))
    return scored.select("campaign_type", "region_code", F.col("hour").cast("int").alias("hour"),
                         "n_calls", "answer_rate",
                         F.get(vector_to_array("probability"), 1).alias("p_answered"))
