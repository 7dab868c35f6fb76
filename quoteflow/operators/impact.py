"""How far prices move after trades, by the size of the trade."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import quotes as Q
from quoteflow.operators.asof import asof_latest
from quoteflow.operators.ranks import smaller_share
from quoteflow.session import materialise

SECOND_US = 1_000_000
AFTER_S = (1, 5)


def trade_impact(trades: DataFrame, book: DataFrame, sessions: DataFrame) -> DataFrame:
    """Mean move of the mid price, in the trade's direction, after trades of each size decile.

    A trade counts if one session holds it and the seconds after it, and if the
    mid price is known at each of those times. Trades of equal size share a
    decile.
    """
    at, longest = F.col("timestamp_exchange_us"), max(AFTER_S) * SECOND_US
    rows = trades.select("symbol", "timestamp_exchange_us", "side", "quantity")
    rows = asof_latest(rows, sessions, ["symbol"], at, "start_us", ["session_id"], {"end_us": F.col("end_us")}, out="session")
    rows = materialise(rows.where(F.col("session.end_us") >= at + longest).drop("session"), "trades-in-sessions")
    for s in (0, *AFTER_S):
        rows = asof_latest(
            rows, book, ["symbol"], at + s * SECOND_US, "timestamp_exchange_us", ["last_update_id"], {"mid": Q.mid_price()}, out=f"after_{s}"
        )
        # Each look-up reads its input twice, so the steps are written out.
        rows = materialise(rows, f"mid-after-{s}")
    known = rows.where(" AND ".join(f"after_{s}.mid IS NOT NULL" for s in (0, *AFTER_S)))
    way = F.when(F.col("side") == "buy", 1).otherwise(-1)
    moves = {f"impact_{s}s_bps": way * (F.col(f"after_{s}.mid") / F.col("after_0.mid") - 1) * 10000 for s in AFTER_S}
    known = known.select("symbol", "quantity", *[m.alias(name) for name, m in moves.items()])
    ranked = known.join(smaller_share(known, ["symbol"], "quantity"), ["symbol", "quantity"])
    decile = (1 + F.floor(10 * F.col("smaller") / F.col("total"))).cast("int")
    return ranked.groupBy("symbol", decile.alias("size_decile")).agg(
        F.count("*").alias("trades"), F.avg("quantity").alias("mean_quantity"), *[F.round(F.avg(m), 6).alias(m) for m in moves]
    )
