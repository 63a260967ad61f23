"""Preparing crawled and licensed text for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs`` runs
them over a folder of tables. Nothing outside this package imports it.
"""
