"""Analytics on contest awards: cleaning, snapshots, leaderboards, trends and feeds on Spark."""

from prizeledger.operators.ledger import Ledger
from prizeledger.session import build_session

__all__ = ["Ledger", "build_session"]
