"""pedalgrid: station-based shared-mobility analytics on Apache Spark.

The package turns raw bike-share trip lines, a station feed, neighbourhood
boundaries and civic point layers into clean trips, a station dimension, an
area x rider x time ridership cube, station-hour facts and dashboard marts.

Every operator is a ``DataFrame -> DataFrame`` function, so jobs compose with
``DataFrame.transform`` and Catalyst sees one declarative plan per job.

Layout:

- ``sources``   typed readers for landed tables, CSV files and ZIP archives
- ``functions`` column expressions (time parts, projections, text repairs)
- ``operators`` cleaning, spatial join, aggregation, statistics and checks
- ``sinks``     table writers: partitioned cube, unique append, bulk export
- ``plans``     end-to-end jobs and one ``(spark, root)`` query per report
- ``streaming`` live ridership from a stream of landed trip files
"""

__version__ = "0.1.0"
