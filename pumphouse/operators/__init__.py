"""DataFrame transformations. Reference times and thresholds are always passed as arguments.

They are lazy, except where one has to estimate a lookup's size, fix range boundaries or iterate.
It then materialises an intermediate table in the shared scratch directory.
"""
