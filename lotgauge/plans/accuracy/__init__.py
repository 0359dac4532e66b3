"""Accuracy analyses beyond the standard reports: trends, seller and model version breakdowns, and error distributions.

Unless documented otherwise, functions use uncleansed sales with a positive price and evaluate the latest estimate.
"""
