"""Business-registry analytics on Apache Spark."""
