"""basketpairs: products bought together, computed as Spark DataFrame jobs.

The package reads order lines (an order id and a product id per line) from
CSV exports or any Spark table, groups them into baskets and counts how often
each pair of products shares an order.  Around that core it offers the
checks, reports, graph measures, models and streaming jobs a data team needs
to run the count on real order data.

Sub-packages:

* ``sources``   -- reading and validating raw CSV exports and order tables.
* ``functions`` -- column expressions shared by the jobs (line format, status
  normalisation, result text).
* ``operators`` -- composable DataFrame transformations (baskets, pair
  counts, measures, graph algorithms, sketches).
* ``plans``     -- whole jobs that read, compute and write (file-to-file job,
  incremental merges, reruns).
* ``streaming`` -- Structured Streaming jobs over the live order-line feed.
"""

__version__ = "0.1.0"
