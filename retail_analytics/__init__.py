"""Retail catalog, order and sales analytics on Spark DataFrames.

The library turns a small shop's store tables (products, categories, users,
orders, order lines, escrows) and its raw inputs (catalog uploads, order
requests, order events, registrations, deletions) into validated loads,
searches, order histories, state-machine replays, payouts and sales reports.

Every operator is a function from DataFrames to DataFrames, so Catalyst plans
the whole job; the ``plans`` package wraps them into jobs that read a folder of
tables, and ``streaming`` runs the stateful ones incrementally.
"""

from retail_analytics.store import Store, load_store

__all__ = ["Store", "load_store"]
