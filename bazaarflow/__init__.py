"""bazaarflow: Spark-native generation, corruption, decoding and analysis of marketplace product events.

The package is organised as:

* ``functions``  – column expressions (repeatable draws, text cleaning, UTF-8 repair, JSON wire codec);
* ``sources``    – table readers and writers (parquet, text, CSV, JDBC, topic frames);
* ``operators``  – DataFrame -> DataFrame building blocks (decode, route, roll up, inject, check);
* ``plans``      – whole batch jobs that read a data folder and return a result DataFrame;
* ``streaming``  – Structured Streaming jobs over the topic and generated event streams.
"""

__version__ = "0.1.0"
