"""Spark-native loyalty-points engine.

From point-of-sale lines, sales lines and a finance ledger, the package computes the
points earned on each ticket line, reconciles redemptions between the two source
systems, removes tax from loyalty discounts and rescales them to the ledger, and
publishes stage and fact tables whose (chain, day) slices can be reloaded safely.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
relational operators, so Catalyst and adaptive execution plan the work.
"""

from loyalflow.config import LoadConfig

__all__ = ["LoadConfig"]
