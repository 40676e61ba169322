"""Fit and score the arrival models of all series in a single query plan.

Spark aggregates each series' history into a fixed-size row (`statistics`), executors fit a model to each row
(`fitting`), and the resulting table, with one row per series, is scored in the JVM (`scoring`).
"""
