"""Preparation of language-model training data with Spark: tokenising,
quality rules, duplicate removal, personal data, licences, archives, packing.

Operators take DataFrames and return DataFrames; jobs take (spark, data_dir).
"""
