"""Encode order features as numeric vectors."""

import json
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    lit,
    pmod,
    raise_error,
    transform,
)

from orderloom.models.features import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from orderloom.operators.scaling import Scaler
from orderloom.session import run_concurrently


def _numeric_columns() -> list[Column]:
    return [col(name) for name in NUMERIC_FEATURES]


@dataclass(frozen=True)
class Encoding:
    """Standardized numeric features followed by one-hot encoded categorical features.

    A level unseen during training is encoded as all zeros.
    """

    scaler: Scaler
    levels: dict[str, list[str]]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Encoding":
        """Fit the scaler and category levels. Pass only training rows to avoid test set leakage."""
        levels_df = train_df.unpivot(
            [], list(CATEGORICAL_FEATURES), "feature", "level"
        ).distinct()
        scaler, level_rows = run_concurrently(
            train_df.sparkSession,
            [lambda: Scaler.fit(train_df, _numeric_columns()), levels_df.collect],
        )
        return cls(
            scaler,
            {
                name: sorted(row.level for row in level_rows if row.feature == name)
                for name in CATEGORICAL_FEATURES
            },
        )

    @property
    def _indicators(self) -> list[tuple[str, str]]:
        return [
            (name, level)
            for name in CATEGORICAL_FEATURES
            for level in self.levels[name]
        ]

    @property
    def names(self) -> list[str]:
        """Encoded feature names, in vector order."""
        return [
            *NUMERIC_FEATURES,
            *(f"{name}_{level}" for name, level in self._indicators),
        ]

    def _levels(self, name: str) -> Column:
        return F.from_json(lit(json.dumps(self.levels[name])), "array<string>")

    @property
    def inputs(self) -> list[Column]:
        """One double per feature: its unscaled value or 1-based level index (0 if unseen)."""
        level_indices = [
            array_position(self._levels(name), col(name)) for name in self.levels
        ]
        return [
            coalesce(
                value.cast("double"),
                raise_error(f"cannot score an order without {name}"),
            )
            for name, value in zip(
                FEATURES, [*_numeric_columns(), *level_indices], strict=True
            )
        ]

    @property
    def origins(self) -> list[tuple[int, int]]:
        """The input index and 1-based level index (-1 if numeric) for each vector position."""
        return [(input_index, -1) for input_index in range(len(NUMERIC_FEATURES))] + [
            (FEATURES.index(name), level_index + 1)
            for name in CATEGORICAL_FEATURES
            for level_index in range(len(self.levels[name]))
        ]

    @cached_property
    def vector(self) -> Column:
        """The encoded features as a dense array of doubles."""

        def one_hot_encode(name: str) -> Column:
            return transform(
                self._levels(name), lambda x: (x == col(name)).cast("double")
            )

        z_scores = array(*self.scaler.scale(_numeric_columns()))
        return concat(z_scores, *map(one_hot_encode, CATEGORICAL_FEATURES))

    def with_features(self, df: DataFrame, scaled: bool = True) -> DataFrame:
        """Add ``features`` for Spark ML. It is sparse, so row size does not grow with cardinality."""
        values = self.scaler.scale(_numeric_columns()) if scaled else _numeric_columns()
        numeric_cols = {
            f"_number_{i}": value.cast("double") for i, value in enumerate(values)
        }
        index_cols, one_hot_cols = (
            [f"_{prefix}_{name}" for name in self.levels] for prefix in ("at", "is")
        )

        def index_category(name: str, alias: str) -> Column:
            """Return the level index. Unseen levels get the last index, which the encoder drops."""
            size = len(self.levels[name]) + 1
            index = pmod(array_position(self._levels(name), col(name)) - 1, lit(size))
            return index.alias(
                alias, metadata={"ml_attr": {"type": "nominal", "num_vals": size}}
            )

        indexed_df = df.withColumns(numeric_cols).select(
            "*", *map(index_category, self.levels, index_cols)
        )
        encoded_df = (
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
            .fit(indexed_df)
            .transform(indexed_df)
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"
        )
        features = col("features").alias(
            "features", metadata={"ml_attr": self._attributes}
        )
        return assembler.transform(encoded_df).select(*df.columns, features)

    @property
    def _attributes(self) -> dict:
        """Vector metadata for Spark ML, which only needs the length."""
        return {"num_attrs": len(self.names)}

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Encoding":
        fields = json.loads(text)
        return cls(Scaler(**fields["scaler"]), fields["levels"])
