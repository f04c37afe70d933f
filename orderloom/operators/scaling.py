"""Z-score scaling using the population standard deviation, where Spark ML uses the sample one."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, count, lit, stddev_pop, when


@dataclass(frozen=True)
class Scaler:
    """Feature means and standard deviations, fitted on ``n_rows`` rows."""

    n_rows: int
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[Column]) -> "Scaler":
        """Fit a scaler. A constant feature gets its exact value as the mean and a stddev of 1."""
        doubles = [feature.cast("double") for feature in features]
        moments = [
            when(F.min(x) < F.max(x), array(avg(x), stddev_pop(x))).otherwise(
                array(coalesce(F.min(x), lit(0.0)), lit(1.0))
            )
            for x in doubles
        ]
        n_rows, *stats = df.agg(count("*"), *moments).first()
        return cls(n_rows, [mean for mean, _ in stats], [stddev for _, stddev in stats])

    def scale(self, features: Sequence[Column]) -> list[Column]:
        return [
            (feature.cast("double") - mean) / stddev
            for feature, mean, stddev in zip(
                features, self.means, self.deviations, strict=True
            )
        ]
