"""Scorers that get predictions from a scoring service's responses or from a saved model."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from ratingloop.execution import materialize
from ratingloop.functions.numbers import finite
from ratingloop.models.collaborative import RatingModel
from ratingloop.operators import arranged
from ratingloop.operators.joins import lookup
from ratingloop.operators.scoring import (
    REQUEST_KEY,
    attach_predictions,
    latest_predictions,
)
from ratingloop.sources.slices import Labels
from ratingloop.sources.store import StoreSnapshot
from ratingloop.tables import BUFFER, SERVED_PREDICTIONS


class Scorer(Protocol):
    def covered(self, rows: DataFrame) -> Labels:
        """Return the IDs of the batches for which ``rows`` may receive predictions."""

    def score(self, rows: DataFrame, batch_ids: Labels) -> DataFrame:
        """Add a ``prediction`` column to ``rows``, which must all belong to the given batches."""

    def for_arrivals(self) -> Callable[[DataFrame], DataFrame]:
        """Return a function like ``score``, optimized for repeated calls on micro-batches."""

    def score_buffer(self, store: StoreSnapshot, batch_ids: Labels) -> DataFrame:
        """Read the given batches from the store's buffer and score them."""
        return self.score(batch_ids.read(store, BUFFER), batch_ids)


@dataclass(frozen=True)
class ServedScorer(Scorer):
    """Looks up predictions in a table of scoring service responses."""

    answers: DataFrame

    def covered(self, rows: DataFrame) -> Labels:
        return Labels.of(self.answers.filter(finite("predicted_rating").isNotNull()))

    def score(self, rows: DataFrame, batch_ids: Labels) -> DataFrame:
        return attach_predictions(rows, batch_ids.among(self.answers))

    def for_arrivals(self) -> Callable[[DataFrame], DataFrame]:
        """Deduplicate the predictions once, then semi-join them with each micro-batch's request keys."""
        latest_df = materialize(
            latest_predictions(self.answers).sortWithinPartitions("batch_id")
        )

        def score_micro_batch(rows: DataFrame) -> DataFrame:
            requests_df = materialize(rows.select(*REQUEST_KEY).distinct())
            matched_df = materialize(
                lookup(
                    Labels.of(requests_df).among(latest_df),
                    requests_df,
                    REQUEST_KEY,
                    "semi",
                )
            )
            return lookup(rows, matched_df, REQUEST_KEY).select(
                *rows.columns, "prediction"
            )

        return score_micro_batch


@dataclass(frozen=True)
class StoredScorer(ServedScorer):
    """Looks up predictions in the store's own table, using a bucketed join once store maintenance has run."""

    @classmethod
    def of(cls, store: StoreSnapshot) -> "StoredScorer":
        return cls(store.read(SERVED_PREDICTIONS))

    def score_buffer(self, store: StoreSnapshot, batch_ids: Labels) -> DataFrame:
        rows, predictions = (
            store.read_arranged(table).map(batch_ids.among)
            for table in (BUFFER, SERVED_PREDICTIONS)
        )
        return arranged.attach_predictions(rows, predictions)


@dataclass(frozen=True)
class ModelScorer(Scorer):
    """Computes predictions with a model, for all users and movies known to that model."""

    model: RatingModel

    def covered(self, rows: DataFrame) -> Labels:
        return Labels.of(rows)

    def score(self, rows: DataFrame, batch_ids: Labels) -> DataFrame:
        return self.model.predict(rows)

    def for_arrivals(self) -> Callable[[DataFrame], DataFrame]:
        return self.model.predict
