"""Measure the accuracy of price estimates against auction lot sale prices, using Spark."""
