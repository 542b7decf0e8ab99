"""Predict and evaluate baseball home wins from season logs with Apache Spark."""
