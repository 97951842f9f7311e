"""Classifiers that predict `anomaly` from the features, and deterministic train/test splits."""

import re
from dataclasses import dataclass

from pyspark.ml import Estimator, classification
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, pmod, when, xxhash64

from shoptrail.operators.events import deduplicate_messages, is_usable
from shoptrail.schemas import FEATURES
from shoptrail.sources.files import Folder

SEED = 42
MAX_TREE_DEPTH = 30

_SPLIT_RESOLUTION = 1 << 20
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def select_valid_examples(labeled: DataFrame) -> DataFrame:
    """Filter to labeled messages with valid features and deduplicate them."""
    return deduplicate_messages(labeled.filter(is_usable()))


def assign_fold(num_folds: int, seed: int = SEED) -> Column:
    """Assign each message to a fold from 1 to `num_folds` by hashing its id.

    Duplicates share a fold, and the result is independent of row order, other rows and task retries.
    """
    return (pmod(xxhash64("message_id", lit(seed)), lit(num_folds)) + 1).cast("int")


def is_held_out(test_fraction: float = 0.25, seed: int = SEED) -> Column:
    """Return a predicate selecting a pseudorandom, unstratified `test_fraction` of messages."""
    return assign_fold(_SPLIT_RESOLUTION, seed) <= test_fraction * _SPLIT_RESOLUTION


def decision_tree(max_depth: int = MAX_TREE_DEPTH) -> Estimator:
    """Create a Gini decision tree with 512 bins and, by default, MLlib's maximum depth."""
    return classification.DecisionTreeClassifier(
        impurity="gini", maxDepth=max_depth, maxBins=512, seed=SEED
    )


def candidate_estimators() -> dict[str, Estimator]:
    """Return the baseline decision tree and alternative classifiers, keyed by name."""
    return {
        "decision_tree": decision_tree(),
        "random_forest": classification.RandomForestClassifier(
            numTrees=20, maxDepth=8, maxBins=256, seed=SEED
        ),
        "boosted_trees": classification.GBTClassifier(
            maxIter=8, maxDepth=4, stepSize=0.3, maxBins=256, seed=SEED
        ),
        "logistic_regression": classification.LogisticRegression(maxIter=25),
    }


@dataclass(frozen=True)
class Classifier:
    """A fitted MLlib classifier. Predicts no anomalies if the training set was empty."""

    model: classification.ClassificationModel | None

    @classmethod
    def fit(
        cls, labeled: DataFrame, estimator: Estimator | None = None
    ) -> "Classifier":
        """Fit an MLlib classifier (a decision tree by default) on rows with valid features."""
        label = (
            col("anomaly")
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA)
        )
        valid_examples = labeled.filter(is_usable())
        if valid_examples.isEmpty():
            return cls(None)
        estimator = (estimator or decision_tree()).copy()
        estimator.setParams(featuresCol="_features", predictionCol="_prediction")
        model = estimator.fit(
            valid_examples.select(label, _feature_vector().alias("_features"))
        )
        for unused_param in ("rawPredictionCol", "probabilityCol"):
            if model.hasParam(unused_param):
                model.set(model.getParam(unused_param), "")
        return cls(model)

    def score(self, purchases: DataFrame, output: str = "anomaly") -> DataFrame:
        """Add the predicted anomaly flag, which is null for rows with invalid features."""
        if self.model is None:
            return purchases.withColumn(output, when(is_usable(), False))
        predictions = self.model.transform(
            purchases.withColumn("_features", _feature_vector())
        )
        flag = when(is_usable(), col("_prediction") == 1)
        return predictions.select(*purchases.columns, flag.alias(output))

    def with_leaf(self, purchases: DataFrame) -> DataFrame:
        """Add each row's `leaf` as an index into `leaf_paths`. Single-tree models only."""
        if self.model is None:
            return purchases.withColumn("leaf", lit(0))
        vectors = purchases.withColumn("_features", _feature_vector())
        predictions = self.model.transform(vectors, {self.model.leafCol: "leaf"})
        return predictions.select(*purchases.columns, col("leaf").cast("int"))

    def leaf_paths(self) -> list[str]:
        """Return root-to-leaf paths (e.g. 'LRL') from left to right. Single-tree models only."""
        if self.model is None:
            return [""]
        paths, path = [], ""
        for indent, keyword in re.findall(
            r"^  ( *)(If|Else|Predict)", self.model.toDebugString, re.M
        ):
            path = path[: len(indent)]
            if keyword == "Predict":
                paths.append(path)
            else:
                path += "L" if keyword == "If" else "R"
        return paths

    def save(self, folder: Folder) -> None:
        """Save the model to a folder in MLlib's native format."""
        folder.write_json(
            "classifier.json", {"class": self.model and type(self.model).__name__}
        )
        if self.model is not None:
            self.model.save((folder / "model").path)

    @classmethod
    def load(cls, folder: Folder) -> "Classifier":
        """Load a classifier written by `save`."""
        class_name = folder.read_json("classifier.json")["class"]
        return cls(
            class_name
            and getattr(classification, class_name).load((folder / "model").path)
        )


def _feature_vector() -> Column:
    return array_to_vector(array(*(coalesce(name, lit(0.0)) for name in FEATURES)))
