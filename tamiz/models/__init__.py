"""Regression and classification with diagnostics.

All row-level computation runs on Spark. Only results the size of a model's parameters are collected to the driver.
"""
