"""DataFrame operators: preparation, grouped reports, baskets, clustering and recommendation.

Each takes DataFrames and column names and returns DataFrames (or a small
fitted-model object whose methods do), so they work on any table shape.
"""
