"""Order analytics for online marketplaces on Apache Spark."""

from tillbook.session import build_session
from tillbook.sources.marketplace import Marketplace

__all__ = ["Marketplace", "build_session"]
