"""Utilities for handling data skew, where one file, request or account holds much of the data."""
