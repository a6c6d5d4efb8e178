"""Trip analytics on Spark.

Ingest raw cab-trip exports, profile them, break earnings, tips and routes down by
segment, run hypothesis tests as distributed aggregations, build histogram and box-plot
tables, and fit, score and explain a linear fare model. Every operator takes and returns
DataFrames; raw rows never have to fit on the driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
