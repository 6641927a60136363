"""A model's signature: the names, order and types of its inputs, and its output schema."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, struct, when
from pyspark.sql.types import NumericType

from cuvee.functions.columns import column, quoted

# Default output schema: the probability of label 1.
PREDICTION_SCHEMA = "prediction double"

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


class SignatureError(ValueError):
    """Raised when a DataFrame's schema does not match a model's inputs."""


@dataclass(frozen=True)
class Signature:
    names: tuple[str, ...]
    types: tuple[str, ...]
    output: str = PREDICTION_SCHEMA

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> "Signature":
        """Infer a signature from the feature columns of a training DataFrame."""
        types = (df.schema[name].dataType.simpleString() for name in features)
        return cls(tuple(features), tuple(types))

    @classmethod
    def from_records(
        cls, records: Iterable[Mapping] | None, output: str | None = None
    ) -> "Signature":
        records = list(records or ())
        return cls(
            tuple(record["input_name"] for record in records),
            tuple(record["input_type"] for record in records),
            output or PREDICTION_SCHEMA,
        )

    def to_records(self) -> list[dict[str, str]]:
        return [
            {"input_name": n, "input_type": t} for n, t in zip(self.names, self.types)
        ]

    def to_column(self) -> Column:
        """Return the input names and types as a literal array of structs for storage."""
        structs = (
            struct(*(lit(value).alias(field) for field, value in record.items()))
            for record in self.to_records()
        )
        return array(*structs)

    def check(self, df: DataFrame) -> None:
        """Raise unless `df` has a numeric column for each input (case-insensitive, as in Spark).

        Only the schema is read, so this triggers no job and also works on streaming DataFrames.
        """
        dtypes = {field.name.lower(): field.dataType for field in df.schema}
        errors = []
        for name in self.names:
            if name.lower() not in dtypes:
                errors.append(f"{name} is absent")
            elif not isinstance(dtypes[name.lower()], NumericType):
                errors.append(
                    f"{name} is {dtypes[name.lower()].simpleString()}, not numeric"
                )
        if errors:
            raise SignatureError(
                f"The input does not fit the model: {'; '.join(errors)}"
            )

    def pack(self) -> Column:
        """Assemble the inputs into a single `array<double>` column."""
        return expr(
            f"array({', '.join(f'double({quoted(name)})' for name in self.names)})"
        )

    def cast_inputs(self) -> dict[str, Column]:
        """Cast each numeric input to its declared type, giving null on truncation or overflow."""
        cast_columns = {}
        for name, dtype in zip(self.names, self.types):
            value = column(name).try_cast(dtype)
            is_integer = dtype in _INTEGER_TYPES
            cast_columns[name] = (
                when(value == column(name), value) if is_integer else value
            )
        return cast_columns
