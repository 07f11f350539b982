"""fundtrace: money-laundering analytics on Spark DataFrames.

The package turns a raw feed of bank transfers into clean typed rows,
per-transfer and per-account features, tree-ensemble scores, and graph
findings (fans, cycles, components and related patterns).  Every stage is a
function from DataFrames to DataFrames, so Catalyst plans and distributes the
whole job; only fitted models and scalar metrics ever reach the driver.

Layout:

* ``sources``   - readers for the transfer feed, account listing, attempt
  listing and CSV files, plus table and JSON sinks.
* ``functions`` - column expressions (timestamp parsing, scalar features,
  hash splits, name keys).
* ``operators`` - DataFrame operators: ingest, features, graph, cycles,
  components, patterns, order statistics, metrics and models.
* ``plans``     - complete jobs that read a data folder and return a result.
* ``streaming`` - incremental and Structured Streaming versions of ingest and
  of the profile, fan-out, hourly and cycle maintenance jobs.
"""

__version__ = "0.1.0"
