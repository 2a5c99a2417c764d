"""Operators for building language-model training corpora on Spark.

Each module holds one operator; ``queries`` applies them to the tables of a data folder.
"""
