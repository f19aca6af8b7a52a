"""roadflow: road-traffic analytics on Spark.

Turns a traffic message log (or raw flow-API polls) into clean observations,
10-minute window features, a boosted-tree delay model and a directed road
multigraph with connectivity and bottleneck rankings. Every step is a
DataFrame -> DataFrame function that works on batch and streaming input;
only the modules in ``sources`` and ``streaming`` perform I/O.
"""

__version__ = "0.1.0"
