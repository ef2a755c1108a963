"""Ingestion and analytics for blockchain transactions and blocks, on Apache Spark."""

from weirflow.schemas import BLOCKS, TRANSACTIONS, Dataset
from weirflow.session import build_session

__all__ = ["BLOCKS", "TRANSACTIONS", "Dataset", "build_session"]
