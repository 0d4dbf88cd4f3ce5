"""Spark ML models for role classification, clustering, topic modelling and pay estimation."""
