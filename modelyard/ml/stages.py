"""Custom Spark ML pipeline stages that address limitations of the built-in ones.

Spark's imputer uses an approximate median, its scaler uses the sample standard deviation, and its indexer
collects all categories to the driver. These stages are exact, and store per-category state in a lookup
table that is saved with the pipeline and applied with a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.param.shared import HasInputCols, Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.encoding import (
    CategoryEncoder,
    Imputation,
    fit_categories,
    fit_categories_by_frequency,
)
from modelyard.operators.joins import LookupTable
from modelyard.sources.tables import create_small_dataframe


def add_columns(expressions: dict[str, str]) -> SQLTransformer:
    """Build a stage that adds columns defined by SQL expressions."""
    select_list = ", ".join(
        f"{expression} AS `{name}`" for name, expression in expressions.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


def imputed_column_names(columns: Sequence[str]) -> list[str]:
    """Return the names of the output columns that ``NumericImputer`` adds."""
    return [f"{name}_filled" for name in columns]


class NumericImputer(Estimator):
    """Imputes nulls using the given ``Imputation`` strategy and optionally standardises the result.

    A column with no values in the training data becomes a constant 0, so it carries no signal.
    """

    def __init__(
        self,
        columns: Sequence[str],
        standardize: bool = False,
        imputation: Imputation = Imputation(),
    ):
        super().__init__()
        self.columns = list(columns)
        self.standardize = standardize
        self.imputation = imputation

    def _fit(self, dataset: DataFrame) -> Transformer:
        compute_stats = (
            self.imputation.fit if self.standardize else self.imputation.fills
        )
        stats_by_column = {
            row.feature: row for row in compute_stats(dataset, self.columns).collect()
        }

        def build_expression(name: str) -> str:
            if (stats := stats_by_column.get(name)) is None:
                return "0D"
            imputed = f"coalesce(`{name}`, {stats.fill!r}D)"
            return (
                f"({imputed} - ({stats.center!r}D)) / {stats.scale!r}D"
                if self.standardize
                else imputed
            )

        return add_columns(
            dict(
                zip(
                    imputed_column_names(self.columns),
                    map(build_expression, self.columns),
                    strict=True,
                )
            )
        )


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/table")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> TableModel:
        return super().load(path).use(self.sparkSession.read.parquet(f"{path}/table"))


class TableModel(Model, HasInputCols, MLReadable, MLWritable):
    """A fitted stage that is saved as its parameters and one Parquet table."""

    table: DataFrame

    def use(self, table: DataFrame) -> TableModel:
        """Set ``table`` as the fitted state and return this stage."""
        raise NotImplementedError

    def write(self) -> _TableWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> _TableReader:
        return _TableReader(cls)


class ValueLookup(TableModel):
    """Joins numeric value columns from a lookup table, using a default for unseen keys.

    ``<first value column>_known`` indicates whether the lookup found a value.
    """

    default = Param(
        Params._dummy(), "default", "the value for unseen keys", TypeConverters.toFloat
    )

    @classmethod
    def of(
        cls, table: DataFrame, key_cols: Sequence[str], default: float
    ) -> ValueLookup:
        """Create a lookup from a table of key columns and numeric value columns."""
        return cls()._set(inputCols=list(key_cols), default=default).use(table)

    def use(self, table: DataFrame) -> ValueLookup:
        self._lookup = LookupTable(table)
        self.table = self._lookup.table
        return self

    def _transform(self, dataset: DataFrame) -> DataFrame:
        value_cols = [
            name for name in self.table.columns if name not in self.getInputCols()
        ]
        return self._lookup.attach(dataset, self.getInputCols()).select(
            *dataset.columns,
            *(
                F.coalesce(name, F.lit(self.getOrDefault(self.default))).alias(name)
                for name in value_cols
            ),
            F.col(value_cols[0]).isNotNull().alias(f"{value_cols[0]}_known"),
        )


class CategoryIndexer(TableModel):
    """Adds ``<column>_slot``, the category's index in the column's one-hot vector.

    The first category and unseen categories map to the last index, which Spark's one-hot encoder drops.
    """

    def use(self, table: DataFrame) -> CategoryIndexer:
        self.codes = CategoryEncoder(table, self.getInputCols())
        self.table = self.codes.table
        return self

    def _transform(self, dataset: DataFrame) -> DataFrame:
        index_cols = []
        for name, cardinality in self.codes.sizes.items():
            code = F.col(f"{name}_code")
            index = F.when(code > 1, code - 2).otherwise(cardinality - 1).cast("double")
            index_cols.append(
                index.alias(f"{name}_slot", metadata=_nominal_metadata(cardinality))
            )
        return self.codes.with_codes(dataset).select(*dataset.columns, *index_cols)


class NominalEncoder(CategoryIndexer):
    """Adds ``<column>_nominal``, a category index marked as nominal so trees split on subsets rather than thresholds.

    A single split can then separate all slow zones from all fast ones, whereas a one-hot column isolates only one.
    Unseen categories map to the most frequent category. With their own index they would take the right branch at
    every split, which is the side with the higher labels.
    """

    @classmethod
    def of(cls, train_df: DataFrame, columns: Sequence[str]) -> NominalEncoder:
        """Fit an encoder on the categories of the given columns."""
        return (
            cls()
            ._set(inputCols=list(columns))
            .use(fit_categories_by_frequency(train_df, columns))
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        nominal_cols = (
            F.greatest(F.col(f"{name}_code") - 1.0, F.lit(0.0)).alias(
                f"{name}_nominal", metadata=_nominal_metadata(cardinality)
            )
            for name, cardinality in self.codes.sizes.items()
        )
        return self.codes.with_codes(dataset).select(*dataset.columns, *nominal_cols)


def _nominal_metadata(cardinality: int) -> dict:
    return {"ml_attr": {"type": "nominal", "num_vals": cardinality}}


class TabularEncoder(Estimator):
    """Builds ``features`` from imputed, optionally scaled numeric columns followed by one-hot encoded categories.

    Null categories become 'Unknown'. Each column's first category and unseen categories are encoded as all zeros.
    """

    def __init__(
        self,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = (),
        standardize: bool = False,
        imputation: Imputation = Imputation(),
    ):
        super().__init__()
        self.measures = list(numeric_cols)
        self.categories = list(categorical_cols)
        self.standardize = standardize
        self.imputation = imputation

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        stages = [
            NumericImputer(self.measures, self.standardize, self.imputation).fit(
                dataset
            )
        ]
        input_cols = imputed_column_names(self.measures)
        if self.categories:
            categories_df = fit_categories(dataset, self.categories)
            indexer = (
                CategoryIndexer()._set(inputCols=self.categories).use(categories_df)
            )
            non_constant_cols = [
                name
                for name, cardinality in indexer.codes.sizes.items()
                if cardinality > 1
            ]
            if non_constant_cols:
                vector_cols = [f"{name}_vector" for name in non_constant_cols]
                encoder = OneHotEncoder(
                    inputCols=[f"{name}_slot" for name in non_constant_cols],
                    outputCols=vector_cols,
                )
                stages += [indexer, encoder.fit(indexer.transform(dataset))]
                input_cols += vector_cols
        return PipelineModel(
            [*stages, VectorAssembler(inputCols=input_cols, outputCol="features")]
        )


def get_fill_values(
    spark: SparkSession, model: PipelineModel, numeric_cols: Sequence[str]
) -> dict[str, float]:
    """Return the value that replaces nulls in each numeric column, for a model starting with a ``TabularEncoder``."""
    nulls_df = create_small_dataframe(
        spark, [{}], ", ".join(f"`{name}` double" for name in numeric_cols)
    )
    return dict(
        zip(
            numeric_cols,
            model.stages[0]
            .transform(nulls_df)
            .select(*imputed_column_names(numeric_cols))
            .first(),
            strict=True,
        )
    )


def feature_names(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return the ``feature_index`` and name of each feature, for a model starting with a ``TabularEncoder``."""
    input_cols = next(
        stage for stage in model.stages if isinstance(stage, VectorAssembler)
    ).getInputCols()
    numeric_cols = [
        name.removesuffix("_filled") for name in input_cols if name.endswith("_filled")
    ]
    names_df = create_small_dataframe(
        spark, enumerate(numeric_cols), "feature_index int, feature string"
    )
    for stage in model.stages:
        if isinstance(stage, CategoryIndexer):
            shifted_index = F.col("feature_index") + len(numeric_cols)
            names_df = names_df.unionByName(
                stage.codes.feature_names().withColumn("feature_index", shifted_index)
            )
    return names_df
