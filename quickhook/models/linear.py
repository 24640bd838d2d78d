"""Linear and logistic models stored as coefficient tables and scored with a single generated SQL expression."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from quickhook.functions.expressions import derive, literal, position_in
from quickhook.models.inputs import Levels, null_if_any_missing
from quickhook.sources.schemas import Schema, to_ddl
from quickhook.sources.scratch import create_small_dataframe

INTERCEPT = "intercept"

_SUMMARY_SCHEMA: Schema = {
    "term": "string",
    "n_rows": "bigint",
    "estimate": "double",
    "std_error": "double",
}
_SAVED_MODEL_SCHEMA: Schema = {
    "logistic": "boolean",
    "n_rows": "bigint",
    "terms": "array<string>",
    "estimates": "array<double>",
    "std_errors": "array<double>",
    "categories": "array<string>",
    "levels": "array<array<string>>",
}


@dataclass(frozen=True)
class LinearModel:
    """Coefficients keyed by term: `intercept`, a feature, an interaction `a:b` or an indicator `feature=level`.

    Levels without a term and terms whose estimate is None contribute zero to the linear predictor.
    """

    estimates: Mapping[str, float | None]
    logistic: bool
    std_errors: Mapping[str, float | None] = field(default_factory=dict)
    levels: Levels = field(default_factory=dict)
    n_rows: int = 0

    @classmethod
    def from_terms(cls, terms_df: DataFrame, model_name: str) -> LinearModel:
        """Build the named logistic model from a table with one row per model and term."""
        terms = (
            terms_df.filter(f"model_name = {literal(model_name)}")
            .select("term", "estimate")
            .collect()
        )
        if not terms:
            raise ValueError(f"there is no stored model named {model_name}")
        return cls(dict(sorted(terms)), logistic=True)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by `save`."""
        (record,) = (
            spark.read.schema(to_ddl(_SAVED_MODEL_SCHEMA)).parquet(path).collect()
        )
        return cls(
            estimates=dict(zip(record.terms, record.estimates)),
            logistic=record.logistic,
            std_errors=dict(zip(record.terms, record.std_errors)),
            levels=dict(zip(record.categories, record.levels)),
            n_rows=record.n_rows,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and the categorical levels it was fitted on, overwriting any model at `path`."""
        record = (
            self.logistic,
            self.n_rows,
            list(self.estimates),
            list(self.estimates.values()),
            [self.std_errors.get(term) for term in self.estimates],
            list(self.levels),
            list(self.levels.values()),
        )
        create_small_dataframe(spark, [record], _SAVED_MODEL_SCHEMA).write.mode(
            "overwrite"
        ).parquet(path)

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per term with its estimate and standard error."""
        records = [
            (term, self.n_rows, coef, self.std_errors.get(term))
            for term, coef in self.estimates.items()
        ]
        return create_small_dataframe(spark, records, _SUMMARY_SCHEMA)

    def prediction(self) -> str:
        """Build a SQL expression for the predicted value or probability; null if any model feature is null."""
        return predict_by_model_index([self], "0")

    def with_prediction(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as the column `output_col`."""
        return derive(df, **{output_col: self.prediction()})


def predict_by_model_index(models: Sequence[LinearModel], index_expr: str) -> str:
    """Build a SQL expression that scores each row with the model at the zero-based `index_expr`.

    All `models` must share a formula. Only the coefficients are looked up per row, because a separate branch for each
    model would generate more code than the JVM will compile.
    """

    def select_by_index(exprs: Sequence[str]) -> str:
        return (
            f"array({', '.join(exprs)})[{index_expr}]" if len(exprs) > 1 else exprs[0]
        )

    term_exprs, numeric_cols = ["0D"], set()
    category_coefs: dict[str, dict[str, list[str]]] = defaultdict(dict)
    for term in dict.fromkeys(term for model in models for term in model.estimates):
        coefs = [literal(model.estimates.get(term) or 0.0) for model in models]
        if term == INTERCEPT:
            term_exprs.append(select_by_index(coefs))
        elif "=" in term:
            category, level = term.split("=", 1)
            category_coefs[_quote_column(category)][level] = coefs
        else:
            factors = [_quote_column(name) for name in term.split(":")]
            numeric_cols.update(factors)
            term_exprs.append(" * ".join([select_by_index(coefs), *factors]))
    for category, level_coefs in category_coefs.items():
        lookup_arrays = [
            f"array(0D, {', '.join(model_coefs)})"
            for model_coefs in zip(*level_coefs.values())
        ]
        term_exprs.append(
            f"{select_by_index(lookup_arrays)}[{position_in(category, list(level_coefs))}]"
        )
    linear_expr = " + ".join(term_exprs)
    return null_if_any_missing(
        sorted(numeric_cols.union(category_coefs)),
        f"1 / (1 + exp(-({linear_expr})))" if models[0].logistic else linear_expr,
    )


def _quote_column(name: str) -> str:
    if not name.isidentifier():
        raise ValueError(f"a model term names {name!r}, which can't be a feature")
    return f"`{name}`"
