"""airlayer: layered air-quality telemetry on Apache Spark.

Raw live poll documents, archive CSV lines and station-mapping rows are turned
into bronze (as landed), silver (typed, tall, rule-checked) and gold (alerts,
summaries, rankings, rollups) DataFrames.  Every transform is a plain
``DataFrame -> DataFrame`` function, so the same code serves batch refreshes
and Structured Streaming queries.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
