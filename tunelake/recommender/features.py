"""Numeric track features shared by both models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, posexplode, stddev_pop, when

from tunelake.sources.inputs import MEASURES

# Genres to one-hot encode. The list is fixed so that every model has the same features.
ONE_HOT_GENRES = (
    "pop",
    "rock",
    "hip-hop",
    "electronic",
    "jazz",
    "r-n-b",
    "country",
    "classical",
    "other",
    "unknown",
)
_GENRE_INDICATORS = {
    f"genre_{genre.replace('-', '_')}": genre for genre in ONE_HOT_GENRES
}

FEATURES = (*MEASURES, *_GENRE_INDICATORS, "composite_popularity")
NUM_FEATURES = len(FEATURES)


def feature_matrix(dim_tracks: DataFrame, audio_features: DataFrame) -> DataFrame:
    """Build the feature matrix for tracks that have audio features, filling null measures with 0."""
    joined = audio_features.join(
        dim_tracks.select("track_id", "primary_genre", "composite_popularity"),
        "track_id",
    )
    return joined.selectExpr(
        "track_id",
        *(f"coalesce(double({name}), 0D) AS {name}" for name in MEASURES),
        *(
            f"double(primary_genre <=> '{genre}') AS {name}"
            for name, genre in _GENRE_INDICATORS.items()
        ),
        "composite_popularity",
    )


@dataclass(frozen=True)
class ScalingStats:
    """Per-feature mean and population standard deviation (0 for a constant feature) over `tracks` rows."""

    tracks: int
    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, matrix: DataFrame) -> ScalingStats:
        value = col("value")
        stddev = when(F.max(value) > F.min(value), stddev_pop(value)).otherwise(0.0)
        unpivoted = matrix.select(
            posexplode(F.expr(f"array({', '.join(FEATURES)})")).alias(
                "feature", "value"
            )
        )
        stats = (
            unpivoted.groupBy("feature").agg(count(value), avg(value), stddev).collect()
        )
        _, counts, means, stddevs = zip(
            *sorted(stats) or [(None, 0, 0.0, 0.0)] * NUM_FEATURES
        )
        return cls(counts[0], dict(zip(FEATURES, means)), dict(zip(FEATURES, stddevs)))

    def _terms(self) -> list[str]:
        return [
            (
                f"({name} - ({self.means[name]!r}D)) / {self.deviations[name]!r}D"
                if self.deviations[name]
                else "0D"
            )
            for name in FEATURES
        ]

    def transform(self, matrix: DataFrame) -> DataFrame:
        """Standardise every feature column in the matrix."""
        return matrix.selectExpr(
            "track_id",
            *(f"{expr} AS {name}" for expr, name in zip(self._terms(), FEATURES)),
        )

    def vector(self) -> Column:
        """Return a row's standardised features as a single array column."""
        return F.expr(f"array({', '.join(self._terms())})").alias("vector")
