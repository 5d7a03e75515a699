"""Score trips with exported linear and boosted models, without Python UDFs.

Both model types use only a trip's route and distance, so either can be precomputed as a lookup table
keyed by route. Scoring is then a join plus simple arithmetic, regardless of the number of trees.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, fields, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from modelyard.functions.dates import parse_timestamp
from modelyard.functions.trips import has_model_inputs, route_feature
from modelyard.operators import joins
from modelyard.operators.binning import with_bin_index
from modelyard.operators.predictions import PREDICTED_COL
from modelyard.sources.schemas import MODEL_METADATA
from modelyard.sources.tables import create_small_dataframe

DISTANCE_COL = "trip_distance"

# Maximum size of a lookup table of predictions by route and distance bin.
TABLE_BYTES = 16 * 1024 * 1024


def model_catalog(saved_models: DataFrame) -> DataFrame:
    """Parse model metadata into columns and flag the latest model of each kind as ``is_deployed``."""
    metadata = F.from_json("metadata_json", MODEL_METADATA)
    recency_window = Window.partitionBy("kind").orderBy(
        F.desc("modified_at"), F.desc("model_dir")
    )
    return saved_models.withColumns(
        {
            "model_name": metadata["model_name"],
            "model_version": metadata["version"],
            "run_id": F.coalesce(metadata["run_id"], F.lit("local")),
            "rmse": metadata["rmse"],
            "trained_at": parse_timestamp(metadata["timestamp"]),
            "is_deployed": F.row_number().over(recency_window) == 1,
        }
    )


@dataclass(frozen=True)
class TripScorer(ABC):
    """Base class for servable duration models, with lineage metadata for their predictions."""

    model_name: str | None
    model_version: str | None
    run_id: str
    rmse: float | None

    @abstractmethod
    def score(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_duration_minutes`` to trips that have all model inputs."""

    def stamp(self) -> dict[str, Column]:
        """Return the lineage columns that link a stored prediction to this model."""
        return {
            "model_name": F.lit(
                "unknown" if self.model_name is None else self.model_name
            ),
            "model_version": F.lit(
                "unknown" if self.model_version is None else self.model_version
            ),
            "model_stage": F.lit("Production"),
            "run_id": F.lit(self.run_id),
        }


@dataclass(frozen=True)
class SavedModel(TripScorer):
    """An exported model: a base value plus either route weights and a distance slope, or tree leaf values."""

    model_dir: str
    kind: str
    base_value: float
    weights: list[Row]
    nodes: list[Row]

    def score(
        self,
        trips: DataFrame,
        output_col: str = PREDICTED_COL,
        known_flag: str | None = None,
    ) -> DataFrame:
        """Add the predicted duration in minutes, or null if any model input is null.

        ``known_flag`` names an optional boolean column indicating whether the trip's route is known to the model.
        """
        if submodels := self._halves_if_too_large():
            scored, (left_col, right_col) = trips, (
                f"_{output_col}_{i}" for i in (1, 2)
            )
            for submodel, partial_col in zip(
                submodels, (left_col, right_col), strict=True
            ):
                scored = submodel.score(scored, partial_col, f"{partial_col}_known")
            prediction = F.col(left_col) + F.col(right_col)
            is_known = F.col(f"{left_col}_known") | F.col(f"{right_col}_known")
        else:
            scored, prediction = (
                self._boosted(trips) if self.kind == "boosted" else self._linear(trips)
            )
            is_known = F.col("_entry").isNotNull()
        new_columns = {
            output_col: prediction,
            **({known_flag: is_known} if known_flag else {}),
        }
        outputs = (
            F.when(has_model_inputs(), expr).alias(name)
            for name, expr in new_columns.items()
        )
        return scored.select(*trips.columns, *outputs)

    def _routes_and_edges(self) -> tuple[list[str], list[float]]:
        routes = sorted({node.feature for node in self.nodes} - {None, DISTANCE_COL})
        return routes, sorted(
            {node.threshold for node in self.nodes if node.feature == DISTANCE_COL}
        )

    def _halves_if_too_large(self) -> list[SavedModel]:
        """Split the ensemble into two additive submodels if its lookup table would exceed ``TABLE_BYTES``.

        The submodels have much smaller tables. Returns an empty list if no split is needed or possible.
        """
        routes, edges = self._routes_and_edges()
        tree_ids = sorted({node.tree_no for node in self.nodes})
        if len(tree_ids) < 2 or 8 * (len(routes) + 1) * (len(edges) + 1) <= TABLE_BYTES:
            return []
        midpoint = tree_ids[len(tree_ids) // 2]
        return [
            replace(
                self, nodes=[node for node in self.nodes if node.tree_no < midpoint]
            ),
            replace(
                self,
                nodes=[node for node in self.nodes if node.tree_no >= midpoint],
                base_value=0.0,
            ),
        ]

    def _linear(self, trips: DataFrame) -> tuple[DataFrame, Column]:
        weights = {row.feature: row.weight or 0.0 for row in self.weights}
        slope = weights.pop(DISTANCE_COL, 0.0)
        joined = _join_route_entries(trips, weights, "double", entry_bytes=8)
        return joined, self.base_value + F.coalesce(
            "_entry", F.lit(0.0)
        ) + slope * F.col(DISTANCE_COL)

    def _boosted(self, trips: DataFrame) -> tuple[DataFrame, Column]:
        routes, edges = self._routes_and_edges()
        *route_rows, default_row = self._minutes_by_route_and_step(
            routes, edges
        ).tolist()
        binned = with_bin_index(trips, DISTANCE_COL, edges, "_step")
        entries = dict(zip(routes, route_rows, strict=True))
        joined = _join_route_entries(
            binned, entries, "array<double>", entry_bytes=8 * len(default_row)
        )
        return joined, F.get(
            F.coalesce("_entry", F.lit(np.array(default_row))), F.col("_step")
        )

    def _minutes_by_route_and_step(
        self, routes: list[str], edges: list[float]
    ) -> np.ndarray:
        """Build the prediction matrix by route and distance bin. The last row is the default for unknown routes.

        Each leaf covers a set of routes and a contiguous range of bins, and contributes only to those cells.
        """
        nodes = {(node.tree_no, node.node_no): node for node in self.nodes}
        route_to_row = {route: row for row, route in enumerate(routes)}
        edge_to_bin = {edge: bin_index for bin_index, edge in enumerate(edges, start=1)}
        predictions = np.full((len(routes) + 1, len(edges) + 1), self.base_value)
        for tree_id in sorted({node.tree_no for node in self.nodes}):
            stack = [(0, np.arange(len(routes) + 1), 0, len(edges) + 1)]
            while stack:
                node_id, rows, start, stop = stack.pop()
                node = nodes[tree_id, node_id]
                if node.feature is None:
                    predictions[rows, start:stop] += node.leaf_value
                elif node.feature == DISTANCE_COL:
                    split_bin = edge_to_bin[node.threshold]
                    stack.append((node.low_node, rows, start, min(stop, split_bin)))
                    stack.append((node.high_node, rows, max(start, split_bin), stop))
                else:
                    low_mask = (rows == route_to_row[node.feature]) < node.threshold
                    stack.append((node.low_node, rows[low_mask], start, stop))
                    stack.append((node.high_node, rows[~low_mask], start, stop))
        return predictions


def load_models(
    saved_models: DataFrame, condition: Column | None = None
) -> list[SavedModel]:
    """Load models oldest first, optionally filtered by a condition on the ``model_catalog`` columns."""
    catalog = model_catalog(saved_models)
    filtered = catalog if condition is None else catalog.filter(condition)
    rows = filtered.select(
        "modified_at", *(field.name for field in fields(SavedModel))
    ).collect()
    return [
        SavedModel(*row[1:])
        for row in sorted(rows, key=lambda row: (row.modified_at, row.model_dir))
    ]


def load_deployed_model(saved_models: DataFrame, kind: str = "boosted") -> SavedModel:
    """Load the latest model of the given kind."""
    models = load_models(saved_models, F.col("is_deployed") & (F.col("kind") == kind))
    if not models:
        raise LookupError(f"There is no saved {kind} model to score with.")
    return models[0]


def _join_route_entries(
    trips: DataFrame, entries: dict, entry_type: str, entry_bytes: int
) -> DataFrame:
    """Left join each route's ``_entry`` onto trips, using a salted join if the lookup is too large to broadcast."""
    lookup = create_small_dataframe(
        trips.sparkSession, entries.items(), f"_route string, _entry {entry_type}"
    )
    keyed_trips = trips.withColumn("_route", route_feature())
    if sum(len(route) + entry_bytes + 32 for route in entries) <= joins.BROADCAST_BYTES:
        return keyed_trips.join(F.broadcast(lookup), "_route", "left")
    return joins.salted_join(keyed_trips, lookup, ["_route"], "left")
