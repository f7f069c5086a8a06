"""Recommendation analytics over users' star ratings of businesses, built on Spark DataFrames."""
