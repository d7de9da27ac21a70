"""quayside: batch and streaming data jobs on Spark DataFrames.

Three families of jobs live here:

* the ATM warehouse (``plans.warehouse``): a flat transaction extract becomes a
  star schema with dense, reproducible surrogate keys, checked and exported;
* rides (``plans.bookings``, ``plans.clickstream``): a landed clickstream topic
  and a bookings extract become typed tables and business metrics;
* retail (``plans.retail``): nested JSON invoices become per-invoice measures
  and one-minute event-time KPIs, in batch or as a stream.

Every function takes and returns DataFrames; files, topics, databases and
catalog tables sit at the edges in ``sources`` and ``streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session", "schemas"]
