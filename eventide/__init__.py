"""eventide: clean, debounce and enrich keyed event streams on Spark.

The library reads keyed JSON messages as they land from a message broker
(a Kafka topic or landed files with the same record layout), validates and
decodes them, keeps the latest message per key in each tumbling arrival
window, stamps a processing time, enriches rows from a lookup table or a
remote lookup service, and writes the result back out.  Every step is a
plain ``DataFrame -> DataFrame`` function that works the same on batch and
streaming DataFrames where Spark allows it.
"""

__version__ = "0.1.0"
