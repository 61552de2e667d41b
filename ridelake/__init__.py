"""Public-transport ingestion, warehouse and analytics jobs for Apache Spark."""
