"""Order pricing and signal evaluation jobs over a folder of tables.

Order jobs read ``paper_orders`` and the rebuilt book. Signal jobs score
the feature rows with the latest saved model (``plans.modelling``), take
round trips and report profit and loss; round trips are written as a
table under the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow.operators import evaluation as E
from quoteflow.operators.accounts import strategy_pnl
from quoteflow.plans.ingest import normalisation
from quoteflow.plans.modelling import scored_rows
from quoteflow.session import materialise

ORDER_SCHEMA = (
    "order_id bigint, symbol string, submit_local_us bigint, side string, quantity double, "
    "fee_bps double, strategy string"
)


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ORDER_SCHEMA).parquet(f"{data_dir}/paper_orders.parquet")


def taker_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.taker_fills(read_orders(spark, data_dir), normalisation(spark, data_dir).book)


def cost_and_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.cost_and_impact(read_orders(spark, data_dir), normalisation(spark, data_dir).book)


def paper_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position and profit of each paper strategy and symbol."""
    orders, book = read_orders(spark, data_dir), normalisation(spark, data_dir).book
    fills = E.taker_fills(orders, book).where("status = 'filled'")
    return strategy_pnl(fills.join(orders.select("order_id", "strategy").distinct(), "order_id"), book)


class Replay:
    """Scored rows, candidates and taken round trips of one evaluation run."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        scored, _ = scored_rows(spark, data_dir)
        self.scored = scored
        self.seq = materialise(E.sequence_scored(scored), "scored-sequence")
        self.candidates = materialise(E.round_trip_candidates(self.seq), "candidates")
        self.trips = materialise(E.round_trips(self.candidates), "round-trips")
        self.skips = E.boundary_skips(self.seq, self.trips)


def round_trip_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Replay(spark, data_dir).candidates.select(*E.TRIP_COLUMNS)


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return Replay(spark, data_dir).trips.select(*E.TRIP_COLUMNS)


def boundary_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    return Replay(spark, data_dir).skips


def replay_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Replay(spark, data_dir)
    return E.pnl_summary(r.scored, r.trips, r.skips)


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.equity_curve(Replay(spark, data_dir).trips)


def pnl_by_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Replay(spark, data_dir)
    return E.pnl_by_latency(r.trips, normalisation(spark, data_dir).book)


