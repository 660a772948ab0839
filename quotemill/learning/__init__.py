"""Models trained on price bars.

Features and aggregates are computed in Spark; only model parameters are collected to the driver.
"""
