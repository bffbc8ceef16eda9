"""A text model that suggests a cash subtype from the statement details.

Rows the keyword rules classify are the training set; the model (tokens and word pairs,
hashed term frequencies weighted by IDF, multinomial logistic regression, all Spark ML) then
suggests a subtype for rows the rules leave UNDEFINED. A held-out share of the classified
rows measures how well it reproduces the rules.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, NGram, RegexTokenizer, StringIndexer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed

FEATURES = 1 << 16


def cash_details(stage_platform_cash: DataFrame, isa: DataFrame, pension: DataFrame) -> DataFrame:
    """Classified platform cash lines with their folded details text."""
    labels = isa.select("line_id", "transfer_subtype_cd").unionByName(pension.select("line_id", "transfer_subtype_cd"))
    return stage_platform_cash.select("line_id", "transfer_details_txt").join(labels, "line_id")


def pipeline() -> Pipeline:
    return Pipeline(stages=[
        SQLTransformer(statement="SELECT *, coalesce(transfer_details_txt, '') AS _text FROM __THIS__"),
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern="[^A-Z]+", toLowercase=False),
        NGram(n=2, inputCol="_tokens", outputCol="_pairs"),
        SQLTransformer(statement="SELECT *, concat(_tokens, _pairs) AS _terms FROM __THIS__"),
        HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=FEATURES),
        IDF(inputCol="_tf", outputCol="_features"),
        StringIndexer(inputCol="transfer_subtype_cd", outputCol="_label", handleInvalid="keep"),
        LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=50, regParam=1e-3),
    ])


def train(labelled: DataFrame, holdout: int = 20) -> tuple[PipelineModel, float]:
    """Fit on the keyword-classified rows; return the model and its accuracy on the ``holdout``
    percent of texts that it has not seen. Rows of equal text stay on one side."""
    held_out = F.pmod(F.xxhash64("transfer_details_txt"), F.lit(100)) < holdout
    known = labelled.where(F.col("transfer_subtype_cd") != "UNDEFINED")
    model = pipeline().fit(known.where(~held_out))
    scored = model.transform(known.where(held_out))
    acc = scored.agg(F.avg((F.col("prediction") == F.col("_label")).cast("double"))).first()[0]
    return model, float(acc) if acc is not None else 0.0


def suggest(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Suggested subtype and its probability for each row."""
    labels = model.stages[-2].labels
    scored = model.transform(rows.withColumn("transfer_subtype_cd", F.lit(None).cast("string")))
    to_label = IndexToString(inputCol="prediction", outputCol="suggested_subtype_cd", labels=labels)
    out = to_label.transform(scored)
    return out.select("line_id", "transfer_details_txt", "suggested_subtype_cd",
                      F.array_max(vector_to_array(F.col("probability"))).alias("confidence"))


def transfer_subtype_model(labelled: DataFrame) -> DataFrame:
    """Suggestions for the UNDEFINED rows, with the model's held-out accuracy on every row.

    Fitting reads the lines several times, so they are written out once.
    """
    labelled = checkpointed(labelled)
    model, acc = train(labelled)
    undefined = labelled.where(F.col("transfer_subtype_cd") == "UNDEFINED").select("line_id", "transfer_details_txt")
    return suggest(model, undefined).withColumn("holdout_accuracy", F.lit(acc))
