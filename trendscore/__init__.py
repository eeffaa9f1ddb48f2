"""Time-series indicators, business health scores and team form on Apache Spark."""
