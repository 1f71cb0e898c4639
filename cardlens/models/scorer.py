"""Scoring pipeline for raw payments: a feature encoder followed by a classifier."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from cardlens.models.classifiers import Classifier
from cardlens.models.features import FEATURES, FeatureEncoder
from cardlens.sources.folders import Folder


@dataclass(frozen=True)
class Scorer:
    """Scores payments with the category codes and run date that the model was trained with."""

    encoder: FeatureEncoder
    classifier: Classifier

    def score(self, payments: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns, label and classifier output for each payment."""
        return self.classifier.score(self.encoder.encode(payments, keep)).drop(
            *FEATURES
        )

    def save(self, folder: Folder) -> None:
        self.encoder.save(folder)
        self.classifier.save(folder)

    @classmethod
    def load(cls, folder: Folder, model_name: str = "forest") -> Self:
        return cls(FeatureEncoder.load(folder), Classifier.load(folder, model_name))
