"""Segment customers with k-means on recency, frequency and spend (RFM).

Iterations use plain aggregations because MLlib's ``KMeans`` initializes its centroids randomly. Initializing from
equal-sized spend tiers makes the segments deterministic and never worse than those tiers.
"""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum
from tillhouse.operators.calendar import get_date_bounds
from tillhouse.operators.ranking import with_running_totals
from tillhouse.session import materialize
from tillhouse.sources import files

FEATURES = ("recency_days", "frequency", "spend")

_SCALED_FEATURE_COLUMNS = [f"x{axis}" for axis in range(len(FEATURES))]
# Squared distances up to this value are treated as rounding error.
_DISTANCE_EPSILON = 1e-20


def build_customer_profiles(sales: DataFrame) -> DataFrame:
    """Compute each known customer's recency in days, sale count and spend, as of the latest sale in the dataset."""
    sales_by_customer = sales.filter("sale_date IS NOT NULL").groupBy("customer_id")
    totals = sales_by_customer.agg(
        F.max("sale_date").alias("last_sale"),
        F.count("*").alias("frequency"),
        money_sum("total_amount").alias("spend"),
    )
    totals = materialize(totals, "customers")
    _, as_of_date = get_date_bounds(totals, "last_sale")
    return totals.filter("customer_id IS NOT NULL").select(
        "customer_id",
        F.datediff(as_of_date, "last_sale").alias("recency_days"),
        "frequency",
        "spend",
    )


@dataclass(frozen=True)
class SegmentModel:
    """Standardization parameters for ``ln(1 + feature)`` and the segment centroids in the scaled space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the 1-based index of the nearest centroid."""
        return self.scale(profiles).select(
            *profiles.columns, self.nearest().alias("segment")
        )

    def scale(self, profiles: DataFrame) -> DataFrame:
        """Add the scaled feature columns. Features that were constant in training are set to 0."""
        scaled_exprs = [
            (
                f"(log1p({feature}) - {mean!r}D) / {stddev!r}D AS {scaled_col}"
                if stddev
                else f"0D AS {scaled_col}"
            )
            for feature, scaled_col, mean, stddev in zip(
                FEATURES, _SCALED_FEATURE_COLUMNS, self.means, self.deviations
            )
        ]
        return profiles.selectExpr("*", *scaled_exprs)

    def nearest(self) -> Column:
        """Return the 1-based index of the centroid nearest to a scaled point."""
        return F.expr(
            f"int(array_position({self._distances()}, array_min({self._distances()})))"
        )

    def distance(self) -> Column:
        """Return the squared distance from a scaled point to its nearest centroid."""
        return F.expr(f"array_min({self._distances()})")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as JSON."""
        files.write_note(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load a saved model for assigning segments to new customers."""
        return cls(**files.read_metadata(spark, path))

    def _distances(self) -> str:
        distance_exprs = (
            " + ".join(
                f"pow({x} - ({c!r}D), 2)"
                for x, c in zip(_SCALED_FEATURE_COLUMNS, centroid)
            )
            for centroid in self.centres
        )
        return f"array({', '.join(distance_exprs) or '0D'})"


def fit_segments(
    profiles: DataFrame, num_segments: int = 5, tolerance: float = 0.01
) -> SegmentModel:
    """Run Lloyd's algorithm until the fraction of customers that would be reassigned is at most ``tolerance``.

    Each iteration is one scan that returns a row per segment. An empty segment is reinitialized at the point
    farthest from its nearest centroid.
    """
    model = _fit_scaling(profiles)
    points = model.scale(profiles)
    centroid = F.array(*map(F.avg, _SCALED_FEATURE_COLUMNS)).alias("centre")
    ranked = with_running_totals(
        points, [F.col("spend"), F.col("customer_id")], {"place": F.lit(1)}
    )
    tier = F.expr(f"(place - 1) * {num_segments} div place_overall AS tier")
    model = replace(
        model,
        centres=[
            row.centre for row in sorted(ranked.groupBy(tier).agg(centroid).collect())
        ],
    )
    prev_model, seen_states = None, []
    while model.centres:
        if (prev_model, model) in seen_states:
            raise RuntimeError("The segments go round in a cycle instead of settling.")
        seen_states.append((prev_model, model))
        is_reassigned = (
            F.lit(True)
            if prev_model is None
            else model.nearest() != prev_model.nearest()
        )
        segment_stats = points.groupBy(model.nearest().alias("segment")).agg(
            centroid,
            F.count("*").alias("size"),
            F.count_if(is_reassigned).alias("moved"),
        )
        segment_rows = sorted(segment_stats.collect())
        if prev_model and sum(row.moved for row in segment_rows) <= tolerance * sum(
            row.size for row in segment_rows
        ):
            return prev_model
        prev_model = model
        model = replace(model, centres=[row.centre for row in segment_rows])
        if len(segment_rows) < num_segments:
            farthest = points.agg(
                F.max(F.array(model.distance(), *_SCALED_FEATURE_COLUMNS))
            ).first()[0]
            if farthest[0] > _DISTANCE_EPSILON:
                prev_model = None
                model = replace(model, centres=[*model.centres, farthest[1:]])
    return model


def _fit_scaling(profiles: DataFrame) -> SegmentModel:
    mean_exprs = (f"coalesce(avg(log1p({name})), 0)" for name in FEATURES)
    stddev_exprs = (
        f"if(min({name}) < max({name}), stddev_pop(log1p({name})), 0)"
        for name in FEATURES
    )
    scaling_params = profiles.selectExpr(
        f"array({', '.join(mean_exprs)})", f"array({', '.join(stddev_exprs)})"
    ).first()
    return SegmentModel(*scaling_params, centres=[])
