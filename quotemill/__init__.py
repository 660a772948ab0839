"""A Spark warehouse for daily fund prices.

`plans` and `streaming` contain the jobs that maintain a `Warehouse`. `operators` and `learning`
contain DataFrame transformations, and `queries` runs predefined queries on a directory of tables.
"""

from quotemill.session import start_session
from quotemill.sources.warehouse import Warehouse

__all__ = ["Warehouse", "start_session"]
