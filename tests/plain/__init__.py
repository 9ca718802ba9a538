"""Brute-force reference implementations of plans not expressible in SQL, in plain Python and independent of the library.

Each function named after a plan takes the dataset directory and yields that plan's expected rows.
"""
