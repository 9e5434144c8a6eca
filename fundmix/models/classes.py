"""Fund class prediction from allocation weights, to fill in missing classes and check declared ones."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmix.columns import CLASS, FUND
from fundmix.operators.mixes import build_weight_vectors
from fundmix.operators.versions import current_registrations
from fundmix.operators.vocabulary import distinct_labels
from fundmix.storage.scratch import Saved

# Funds whose id ends in one of these are held out of training, so that accuracy can be measured on them.
TEST_ID_SUFFIXES = ("0", "1")


def predict_fund_classes(positions: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each fund's declared class, predicted class and ``role``: 'train', 'test' or 'unlabelled'.

    The model is multinomial naive Bayes, which is fitted in a single aggregation. Its features are the square
    root of each weight and an indicator of whether the type is held, so that small holdings typical of a class
    are not dominated by the large ones common to all classes.
    """
    declared = F.col("declared_class")
    role = F.when(declared.isNull(), "unlabelled").when(
        F.substring(FUND, -1, 1).isin(*TEST_ID_SUFFIXES), "test"
    )
    registered = current_registrations(registry, [CLASS]).withColumnRenamed(
        CLASS, "declared_class"
    )
    labelled = (
        build_weight_vectors(positions)
        .rows.join(registered, FUND, "left")
        .withColumn("role", role.otherwise("train"))
    )
    features = F.concat(
        F.transform("mix", F.sqrt),
        F.transform("mix", lambda weight: F.signum(weight) / 2),
    )
    funds = Saved(labelled).rows.withColumn("features", array_to_vector(features))

    training = funds.filter(F.col("role") == "train")
    classes = distinct_labels(training, "declared_class")
    class_list = F.lit(classes).cast("array<string>")
    if len(classes) > 1:
        examples = training.withColumn(
            "label", F.array_position(class_list, declared) - 1
        )
        scored = NaiveBayes(smoothing=0.3).fit(examples).transform(funds)
    else:
        scored = funds.withColumn("prediction", F.lit(0))
    predicted = F.get(class_list, F.col("prediction").cast("int"))
    return scored.select(FUND, declared, "role", predicted.alias("predicted_class"))
