"""Operators that transform DataFrames or fit small state objects from them."""
