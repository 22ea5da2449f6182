"""Distributed sparse linear algebra on Spark, used to fit the classifier and recommender."""
