"""The seven classifiers and their hyperparameter searches."""

from pairscore.learners.base import Learner, Model
from pairscore.learners.linear import LinearSvm, Logistic, NaiveBayes
from pairscore.learners.networks import Network
from pairscore.learners.spark_ml import SparkMl
from pairscore.learners.trees import BoostedTrees, DecisionTree, RandomForest

LEARNERS: dict[str, Learner] = {
    "logistic": Logistic(),
    "naive_bayes": NaiveBayes(),
    "linear_svm": LinearSvm(),
    "boosted_tree": BoostedTrees(),
    "decision_tree": DecisionTree(),
    "random_forest": RandomForest(),
    "mlp": Network(),
}

SEARCHES: dict[str,] = {}

__all__ = [
    "LEARNERS",
    "SEARCHES",
    "BoostedTrees",
    "DecisionTree",
    "Learner",
    "LinearSvm",
    "Logistic",
    "Model",
    "NaiveBayes",
    "Network",
    "RandomForest",
    "SparkMl",
]
